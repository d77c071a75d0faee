-- Every register line with its cohort flag: cause columns joined by one space,
-- a null read as 'nan', lower-cased, searched for the keywords (dot = any character).
SELECT *,
  regexp_matches(lower(concat_ws(' ',
    coalesce(diag1, 'nan'), coalesce(capitulo_diag1, 'nan'), coalesce(glosa_capitulo_diag1, 'nan'),
    coalesce(glosa_grupo_diag1, 'nan'), coalesce(glosa_categoria_diag1, 'nan'),
    coalesce(glosa_subcategoria_diag1, 'nan'), coalesce(diag2, 'nan'), coalesce(capitulo_diag2, 'nan'),
    coalesce(glosa_categoria_diag2, 'nan'), coalesce(glosa_subcategoria_diag2, 'nan'))),
    '(?s)(covid|coronavirus|sars-cov|u07.1|u07.2)') AS en_cohorte
FROM death_records
