-- needs: candidates dim_location
-- Candidates with their commune key and the first failing check, if any.
SELECT c.*, l.ubicacion_id,
  CASE WHEN c.fecha IS NULL OR c.fecha NOT BETWEEN DATE '2019-01-01' AND DATE '2022-12-31' THEN 'fecha'
       WHEN l.ubicacion_id IS NULL THEN 'comuna'
       WHEN c.edad IS NULL OR c.edad NOT BETWEEN 0 AND 110 THEN 'edad'
       WHEN c.codigo_diag IS NULL THEN 'diagnostico' END AS motivo
FROM candidates c LEFT JOIN dim_location l ON c.codigo_comuna = l.codigo_comuna
