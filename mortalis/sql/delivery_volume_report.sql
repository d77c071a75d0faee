WITH g AS (SELECT lote, count(*) AS c FROM death_records GROUP BY record_id, lote, linea, recibido_en, anio, fecha_def, sexo_nombre, edad_tipo, edad_cant, cod_comuna, comuna, nombre_region, diag1, capitulo_diag1, glosa_capitulo_diag1, glosa_grupo_diag1, glosa_categoria_diag1, glosa_subcategoria_diag1, diag2, capitulo_diag2, glosa_categoria_diag2, glosa_subcategoria_diag2, lugar_defuncion),
v AS (SELECT lote, sum(c) AS lineas, sum(c - 1) AS repetidas FROM g GROUP BY lote),
r AS (SELECT lote, count(DISTINCT record_id) AS registros FROM death_records GROUP BY lote),
f AS (SELECT lote, count(*) AS nuevos FROM (SELECT * FROM death_records
        QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en, lote, linea) = 1) GROUP BY lote)
SELECT v.lote, CAST(v.lineas AS BIGINT) AS lineas, CAST(v.repetidas AS BIGINT) AS repetidas, r.registros,
  coalesce(f.nuevos, 0) AS nuevos, r.registros - coalesce(f.nuevos, 0) AS revisiones
FROM v JOIN r USING (lote) LEFT JOIN f USING (lote)
