-- needs: star
SELECT anio, trimestre, mes,
  CAST(CASE grouping(anio, trimestre, mes) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS nivel,
  count(*) AS defunciones
FROM star GROUP BY ROLLUP (anio, trimestre, mes)
