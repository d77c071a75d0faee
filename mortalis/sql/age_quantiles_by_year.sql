-- needs: fact
SELECT anio, count(*) AS n,
  CAST(quantile_cont(edad_fallecimiento, 0.25) AS DOUBLE) AS q1,
  CAST(quantile_cont(edad_fallecimiento, 0.5) AS DOUBLE) AS mediana,
  CAST(quantile_cont(edad_fallecimiento, 0.75) AS DOUBLE) AS q3,
  min(edad_fallecimiento) AS minimo, max(edad_fallecimiento) AS maximo
FROM fact GROUP BY anio
