-- needs: typed_lines
SELECT 'typed_register' AS tabla, 'not_null' AS regla, columna, violaciones FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE anio IS NULL) AS anio, count(*) FILTER (WHERE fecha IS NULL) AS fecha,
    count(*) FILTER (WHERE sexo IS NULL) AS sexo, count(*) FILTER (WHERE edad IS NULL) AS edad,
    count(*) FILTER (WHERE codigo_comuna IS NULL) AS codigo_comuna,
    count(*) FILTER (WHERE codigo_diag IS NULL) AS codigo_diag,
    count(*) FILTER (WHERE tipo_lugar IS NULL) AS tipo_lugar
  FROM typed_lines) ON COLUMNS(*) INTO NAME columna VALUE violaciones)
