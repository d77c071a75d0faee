SELECT 'death_records' AS tabla, 'lote,linea' AS clave, lote || '|' || CAST(linea AS VARCHAR) AS valor, count(*) AS filas
  FROM death_records GROUP BY lote, linea HAVING count(*) > 1
UNION ALL SELECT 'death_records', 'record_id', CAST(record_id AS VARCHAR), count(*)
  FROM death_records GROUP BY record_id HAVING count(*) > 1
UNION ALL SELECT 'communes', 'codigo_comuna', CAST(codigo_comuna AS VARCHAR), count(*)
  FROM communes GROUP BY codigo_comuna HAVING count(*) > 1
UNION ALL SELECT 'population_estimates', 'codigo_comuna,anio,sexo,grupo_etario',
  CAST(codigo_comuna AS VARCHAR) || '|' || CAST(anio AS VARCHAR) || '|' || sexo || '|' || grupo_etario, count(*)
  FROM population_estimates GROUP BY codigo_comuna, anio, sexo, grupo_etario HAVING count(*) > 1
UNION ALL SELECT 'vaccinations', 'codigo_comuna,semana,dosis',
  CAST(codigo_comuna AS VARCHAR) || '|' || strftime(semana, '%Y-%m-%d') || '|' || CAST(dosis AS VARCHAR), count(*)
  FROM vaccinations GROUP BY codigo_comuna, semana, dosis HAVING count(*) > 1
UNION ALL SELECT 'icd_codes', 'codigo_subcategoria', codigo_subcategoria, count(*)
  FROM icd_codes GROUP BY codigo_subcategoria HAVING count(*) > 1
UNION ALL SELECT 'holidays', 'fecha', strftime(fecha, '%Y-%m-%d'), count(*)
  FROM holidays GROUP BY fecha HAVING count(*) > 1
