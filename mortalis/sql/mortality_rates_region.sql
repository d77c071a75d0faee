-- needs: star regions pop_latest
WITH sp AS (SELECT r.codigo_region, r.nombre_region, CAST(y AS INTEGER) AS anio FROM regions r, range(2019, 2023) t(y)),
d AS (SELECT codigo_region, anio, count(*) AS n FROM star GROUP BY ALL),
p AS (SELECT c.codigo_region, p.anio, sum(p.poblacion) AS poblacion FROM pop_latest p
      JOIN communes c USING (codigo_comuna) GROUP BY ALL)
SELECT sp.anio, sp.codigo_region, sp.nombre_region, coalesce(d.n, 0) AS defunciones,
  CAST(p.poblacion AS BIGINT) AS poblacion,
  CASE WHEN p.poblacion <> 0 THEN coalesce(d.n, 0) * 100000.0 / p.poblacion END AS tasa_100k
FROM sp LEFT JOIN d USING (codigo_region, anio) LEFT JOIN p USING (codigo_region, anio)
