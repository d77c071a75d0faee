-- needs: lines
WITH g AS (SELECT glosa_subcategoria_diag1, count(*) AS defunciones FROM lines
           WHERE en_cohorte AND glosa_subcategoria_diag1 IS NOT NULL GROUP BY 1)
SELECT glosa_subcategoria_diag1, defunciones,
  CAST(row_number() OVER (ORDER BY defunciones DESC, glosa_subcategoria_diag1) AS INTEGER) AS posicion
FROM g ORDER BY posicion LIMIT 10
