-- needs: star
SELECT anio, nombre_region, tipo_lugar, count(*) AS defunciones,
  count(*) / sum(count(*)) OVER (PARTITION BY anio, nombre_region) AS share
FROM star GROUP BY anio, nombre_region, tipo_lugar
