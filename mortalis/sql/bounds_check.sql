SELECT 'death_records' AS tabla, 'comuna' AS columna, 100 AS limite, count(*) FILTER (WHERE length(comuna) > 100) AS violaciones FROM death_records
UNION ALL SELECT 'death_records', 'nombre_region', 100, count(*) FILTER (WHERE length(nombre_region) > 100) FROM death_records
UNION ALL SELECT 'death_records', 'diag1', 10, count(*) FILTER (WHERE length(diag1) > 10) FROM death_records
UNION ALL SELECT 'death_records', 'glosa_capitulo_diag1', 255, count(*) FILTER (WHERE length(glosa_capitulo_diag1) > 255) FROM death_records
UNION ALL SELECT 'death_records', 'glosa_grupo_diag1', 255, count(*) FILTER (WHERE length(glosa_grupo_diag1) > 255) FROM death_records
UNION ALL SELECT 'death_records', 'glosa_categoria_diag1', 255, count(*) FILTER (WHERE length(glosa_categoria_diag1) > 255) FROM death_records
UNION ALL SELECT 'death_records', 'glosa_subcategoria_diag1', 500, count(*) FILTER (WHERE length(glosa_subcategoria_diag1) > 500) FROM death_records
UNION ALL SELECT 'icd_codes', 'glosa_subcategoria', 500, count(*) FILTER (WHERE length(glosa_subcategoria) > 500) FROM icd_codes
