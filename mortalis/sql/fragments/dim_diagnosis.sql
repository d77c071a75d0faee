-- needs: candidates
-- One row per conformed main-cause code of the candidates, with its ICD-10 hierarchy.
SELECT CAST(row_number() OVER (ORDER BY d.codigo_diag) AS INTEGER) AS diagnostico_id,
  d.codigo_diag, d.tipo_covid, i.capitulo AS capitulo_diag, i.glosa_capitulo, i.codigo_grupo,
  i.glosa_grupo, i.codigo_categoria, i.glosa_categoria, i.codigo_subcategoria, i.glosa_subcategoria,
  TRUE AS es_causa_principal
FROM (SELECT DISTINCT codigo_diag, tipo_covid FROM candidates WHERE codigo_diag IS NOT NULL) d
LEFT JOIN icd_codes i ON i.codigo_subcategoria = d.codigo_diag
