SELECT 'comuna' AS relacion, trim(cod_comuna) AS valor, count(*) AS filas FROM death_records
  WHERE cod_comuna IS NOT NULL AND (NOT regexp_full_match(trim(cod_comuna), '[+-]?[0-9]+')
    OR TRY_CAST(trim(cod_comuna) AS INTEGER) IS NULL
    OR TRY_CAST(trim(cod_comuna) AS INTEGER) NOT IN (SELECT codigo_comuna FROM communes))
  GROUP BY 2
UNION ALL SELECT 'diagnostico', replace(upper(trim(diag1)), '.', ''), count(*) FROM death_records
  WHERE diag1 IS NOT NULL AND replace(upper(trim(diag1)), '.', '') NOT IN (SELECT codigo_subcategoria FROM icd_codes)
  GROUP BY 2
UNION ALL SELECT 'lugar', lugar_defuncion, count(*) FROM death_records
  WHERE lugar_defuncion IS NOT NULL AND lugar_defuncion NOT IN (SELECT etiqueta FROM place_labels) GROUP BY 2
UNION ALL SELECT 'poblacion', CAST(codigo_comuna AS VARCHAR), count(*) FROM population_estimates
  WHERE codigo_comuna IS NOT NULL AND codigo_comuna NOT IN (SELECT codigo_comuna FROM communes) GROUP BY 2
UNION ALL SELECT 'vacunas', CAST(codigo_comuna AS VARCHAR), count(*) FROM vaccinations
  WHERE codigo_comuna IS NOT NULL AND codigo_comuna NOT IN (SELECT codigo_comuna FROM communes) GROUP BY 2
