-- needs: star pop_latest
WITH sp AS (SELECT c.codigo_comuna, CAST(y AS INTEGER) AS anio FROM communes c, range(2019, 2023) t(y)),
d AS (SELECT codigo_comuna, anio, count(*) AS n FROM star GROUP BY ALL),
p AS (SELECT codigo_comuna, anio, sum(poblacion) AS poblacion FROM pop_latest GROUP BY ALL)
SELECT sp.codigo_comuna, sp.anio, coalesce(d.n, 0) AS defunciones, CAST(p.poblacion AS BIGINT) AS poblacion,
  CASE WHEN p.poblacion <> 0 THEN coalesce(d.n, 0) * 100000.0 / p.poblacion END AS tasa_100k
FROM sp LEFT JOIN d USING (codigo_comuna, anio) LEFT JOIN p USING (codigo_comuna, anio)
