-- needs: current_lines
WITH t AS (SELECT *,
  regexp_matches(lower(concat_ws(' ', coalesce(diag2, 'nan'), coalesce(capitulo_diag2, 'nan'),
    coalesce(glosa_categoria_diag2, 'nan'), coalesce(glosa_subcategoria_diag2, 'nan'))),
    '(?s)(covid|coronavirus|sars-cov|u07.1|u07.2)') AS m2,
  regexp_matches(lower(concat_ws(' ', coalesce(diag1, 'nan'), coalesce(capitulo_diag1, 'nan'), coalesce(glosa_capitulo_diag1, 'nan'),
    coalesce(glosa_grupo_diag1, 'nan'), coalesce(glosa_categoria_diag1, 'nan'),
    coalesce(glosa_subcategoria_diag1, 'nan'))),
    '(?s)(covid|coronavirus|sars-cov|u07.1|u07.2)') AS m1,
  CASE WHEN regexp_full_match(trim(fecha_def), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(trim(fecha_def), '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(trim(fecha_def), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         THEN CAST(try_strptime(trim(fecha_def), '%d/%m/%Y') AS DATE) END AS fecha
  FROM current_lines)
SELECT CAST(year(fecha) AS INTEGER) AS anio, trim(capitulo_diag1) AS capitulo_diag1, count(*) AS defunciones
FROM t WHERE m2 AND NOT m1 GROUP BY 1, 2
