-- needs: checked dim_diagnosis
-- Fact rows (without the load time, which differs per load).
SELECT c.record_id AS defuncion_id,
  CAST(year(c.fecha) * 10000 + month(c.fecha) * 100 + day(c.fecha) AS INTEGER) AS fecha_id,
  c.ubicacion_id,
  CAST(c.edad * 3 + CASE c.sexo WHEN 'Hombre' THEN 1 WHEN 'Mujer' THEN 2 ELSE 3 END AS INTEGER) AS persona_id,
  d.diagnostico_id,
  CAST(CASE c.tipo_lugar WHEN 'Hospital o Clínica' THEN 1 WHEN 'Domicilio' THEN 2 WHEN 'Otro' THEN 3
       WHEN 'No especificado' THEN 4 END AS INTEGER) AS lugar_id,
  1 AS cantidad_defunciones, c.edad AS edad_fallecimiento,
  CAST(c.fecha - DATE '2020-03-01' AS INTEGER) AS dias_desde_inicio_pandemia,
  'DEIS' AS fuente_datos, CAST(year(c.fecha) AS INTEGER) AS anio
FROM checked c LEFT JOIN dim_diagnosis d ON c.codigo_diag = d.codigo_diag
WHERE c.motivo IS NULL
