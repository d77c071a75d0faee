SELECT columna, valor, count(*) AS lineas FROM (
  SELECT 'sexo_nombre' AS columna, sexo_nombre AS valor FROM death_records
  UNION ALL SELECT 'edad_tipo', edad_tipo FROM death_records
  UNION ALL SELECT 'lugar_defuncion', lugar_defuncion FROM death_records
  UNION ALL SELECT 'nombre_region', nombre_region FROM death_records
  UNION ALL SELECT 'capitulo_diag1', capitulo_diag1 FROM death_records)
GROUP BY ALL
