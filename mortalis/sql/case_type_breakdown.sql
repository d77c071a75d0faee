-- needs: star
SELECT anio, tipo_covid, count(*) AS defunciones,
  count(*) / sum(count(*)) OVER (PARTITION BY anio) AS share
FROM star GROUP BY anio, tipo_covid
