-- needs: current_lines
SELECT replace(upper(trim(diag1)), '.', '') AS causa_principal, replace(upper(trim(diag2)), '.', '') AS causa_secundaria,
  count(*) AS registros, count(*) / sum(count(*)) OVER () AS share
FROM current_lines WHERE en_cohorte AND diag1 IS NOT NULL AND diag2 IS NOT NULL GROUP BY 1, 2
