-- needs: lines
-- The current version of each record: latest arrival, then batch, then line.
SELECT * FROM lines
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en DESC, lote DESC, linea DESC) = 1
