-- needs: lines
WITH c AS (SELECT * EXCLUDE (en_cohorte) FROM lines WHERE en_cohorte),
u AS (UNPIVOT (SELECT
  count(record_id) AS record_id, count(lote) AS lote, count(linea) AS linea, count(recibido_en) AS recibido_en,
  count(anio) AS anio, count(fecha_def) AS fecha_def, count(sexo_nombre) AS sexo_nombre,
  count(edad_tipo) AS edad_tipo, count(edad_cant) AS edad_cant, count(cod_comuna) AS cod_comuna,
  count(comuna) AS comuna, count(nombre_region) AS nombre_region, count(diag1) AS diag1,
  count(capitulo_diag1) AS capitulo_diag1, count(glosa_capitulo_diag1) AS glosa_capitulo_diag1,
  count(glosa_grupo_diag1) AS glosa_grupo_diag1, count(glosa_categoria_diag1) AS glosa_categoria_diag1,
  count(glosa_subcategoria_diag1) AS glosa_subcategoria_diag1, count(diag2) AS diag2,
  count(capitulo_diag2) AS capitulo_diag2, count(glosa_categoria_diag2) AS glosa_categoria_diag2,
  count(glosa_subcategoria_diag2) AS glosa_subcategoria_diag2, count(lugar_defuncion) AS lugar_defuncion
  FROM c) ON COLUMNS(*) INTO NAME columna VALUE no_nulos)
SELECT CAST(o.posicion AS INTEGER) AS posicion, u.columna, u.no_nulos
FROM u JOIN (SELECT column_name, column_index AS posicion FROM duckdb_columns()
             WHERE table_name = 'death_records') o ON o.column_name = u.columna
