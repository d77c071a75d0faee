-- needs: lines
WITH f AS (SELECT * FROM lines
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en, lote, linea) = 1),
t AS (SELECT CASE WHEN regexp_full_match(trim(fecha_def), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN CAST(try_strptime(trim(fecha_def), '%Y-%m-%d') AS DATE)
                  WHEN regexp_full_match(trim(fecha_def), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                    THEN CAST(try_strptime(trim(fecha_def), '%d/%m/%Y') AS DATE) END AS fecha,
             CAST(timezone('UTC', recibido_en) AS DATE) AS llegada FROM f),
d AS (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(llegada - fecha AS INTEGER) AS retraso FROM t
      WHERE fecha IS NOT NULL),
r AS (SELECT anio, retraso, row_number() OVER (PARTITION BY anio ORDER BY retraso) AS k,
             count(*) OVER (PARTITION BY anio) AS n FROM d)
SELECT anio, count(*) AS registros,
  CAST(min(retraso) FILTER (WHERE k * 100 >= n * 50) AS INTEGER) AS p50,
  CAST(min(retraso) FILTER (WHERE k * 100 >= n * 90) AS INTEGER) AS p90,
  CAST(min(retraso) FILTER (WHERE k * 100 >= n * 99) AS INTEGER) AS p99,
  CAST(max(retraso) AS INTEGER) AS maximo, count(*) FILTER (WHERE retraso > 60) AS tardios
FROM r GROUP BY anio
