SELECT record_id, lote, linea, count(*) AS copias FROM death_records
GROUP BY record_id, lote, linea, recibido_en, anio, fecha_def, sexo_nombre, edad_tipo, edad_cant, cod_comuna, comuna, nombre_region, diag1, capitulo_diag1, glosa_capitulo_diag1, glosa_grupo_diag1, glosa_categoria_diag1, glosa_subcategoria_diag1, diag2, capitulo_diag2, glosa_categoria_diag2, glosa_subcategoria_diag2, lugar_defuncion
HAVING count(*) > 1
