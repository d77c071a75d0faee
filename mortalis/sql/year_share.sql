-- needs: fact
SELECT anio, count(*) AS defunciones, count(*) / sum(count(*)) OVER () AS share,
  count(*) = max(count(*)) OVER () AS es_pico
FROM fact GROUP BY anio
