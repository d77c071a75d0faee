SELECT columna, completos, total, completos / total AS share FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE trim(fecha_def) <> '') AS fecha_def,
    count(*) FILTER (WHERE trim(sexo_nombre) <> '') AS sexo_nombre,
    count(*) FILTER (WHERE trim(edad_cant) <> '') AS edad_cant,
    count(*) FILTER (WHERE trim(cod_comuna) <> '') AS cod_comuna,
    count(*) FILTER (WHERE trim(nombre_region) <> '') AS nombre_region,
    count(*) FILTER (WHERE trim(diag1) <> '') AS diag1,
    count(*) AS total
  FROM death_records) ON fecha_def, sexo_nombre, edad_cant, cod_comuna, nombre_region, diag1
  INTO NAME columna VALUE completos)
