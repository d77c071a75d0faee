WITH f AS (SELECT * FROM death_records
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en, lote, linea) = 1),
c AS (SELECT * FROM death_records
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en DESC, lote DESC, linea DESC) = 1),
m AS (SELECT record_id FROM death_records GROUP BY record_id HAVING count(DISTINCT lote) >= 2)
SELECT campo, registros FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE f.anio IS DISTINCT FROM c.anio) AS anio,
    count(*) FILTER (WHERE f.fecha_def IS DISTINCT FROM c.fecha_def) AS fecha_def,
    count(*) FILTER (WHERE f.sexo_nombre IS DISTINCT FROM c.sexo_nombre) AS sexo_nombre,
    count(*) FILTER (WHERE f.edad_tipo IS DISTINCT FROM c.edad_tipo) AS edad_tipo,
    count(*) FILTER (WHERE f.edad_cant IS DISTINCT FROM c.edad_cant) AS edad_cant,
    count(*) FILTER (WHERE f.cod_comuna IS DISTINCT FROM c.cod_comuna) AS cod_comuna,
    count(*) FILTER (WHERE f.comuna IS DISTINCT FROM c.comuna) AS comuna,
    count(*) FILTER (WHERE f.nombre_region IS DISTINCT FROM c.nombre_region) AS nombre_region,
    count(*) FILTER (WHERE f.diag1 IS DISTINCT FROM c.diag1) AS diag1,
    count(*) FILTER (WHERE f.capitulo_diag1 IS DISTINCT FROM c.capitulo_diag1) AS capitulo_diag1,
    count(*) FILTER (WHERE f.glosa_capitulo_diag1 IS DISTINCT FROM c.glosa_capitulo_diag1) AS glosa_capitulo_diag1,
    count(*) FILTER (WHERE f.glosa_grupo_diag1 IS DISTINCT FROM c.glosa_grupo_diag1) AS glosa_grupo_diag1,
    count(*) FILTER (WHERE f.glosa_categoria_diag1 IS DISTINCT FROM c.glosa_categoria_diag1) AS glosa_categoria_diag1,
    count(*) FILTER (WHERE f.glosa_subcategoria_diag1 IS DISTINCT FROM c.glosa_subcategoria_diag1) AS glosa_subcategoria_diag1,
    count(*) FILTER (WHERE f.diag2 IS DISTINCT FROM c.diag2) AS diag2,
    count(*) FILTER (WHERE f.capitulo_diag2 IS DISTINCT FROM c.capitulo_diag2) AS capitulo_diag2,
    count(*) FILTER (WHERE f.glosa_categoria_diag2 IS DISTINCT FROM c.glosa_categoria_diag2) AS glosa_categoria_diag2,
    count(*) FILTER (WHERE f.glosa_subcategoria_diag2 IS DISTINCT FROM c.glosa_subcategoria_diag2) AS glosa_subcategoria_diag2,
    count(*) FILTER (WHERE f.lugar_defuncion IS DISTINCT FROM c.lugar_defuncion) AS lugar_defuncion
  FROM f JOIN c USING (record_id) JOIN m USING (record_id))
  ON COLUMNS(*) INTO NAME campo VALUE registros)
