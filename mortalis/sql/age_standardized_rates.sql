-- needs: star regions pop_latest
WITH g AS (SELECT * FROM (VALUES ('Infantil'), ('Juvenil'), ('Adulto'), ('Adulto Mayor')) v(grupo_etario)),
sp AS (SELECT r.codigo_region, CAST(y AS INTEGER) AS anio, g.grupo_etario FROM regions r, range(2019, 2023) t(y), g),
d AS (SELECT codigo_region, anio, grupo_etario, count(*) AS d FROM star GROUP BY ALL),
p AS (SELECT c.codigo_region, p.anio, p.grupo_etario, sum(p.poblacion) AS pop FROM pop_latest p
      JOIN communes c USING (codigo_comuna) GROUP BY ALL),
w AS (SELECT grupo_etario, CAST(sum(poblacion) AS DOUBLE) AS peso FROM pop_latest WHERE anio = 2020 GROUP BY 1),
x AS (SELECT sp.*, coalesce(d.d, 0) AS d, p.pop, w.peso FROM sp LEFT JOIN d USING (codigo_region, anio, grupo_etario)
      LEFT JOIN p USING (codigo_region, anio, grupo_etario) LEFT JOIN w USING (grupo_etario))
SELECT anio, codigo_region,
  CASE WHEN sum(pop) > 0 THEN sum(d) * 100000.0 / sum(pop) END AS tasa_cruda,
  CASE WHEN count(*) FILTER (WHERE pop IS NULL OR pop <= 0) = 0 AND sum(peso) > 0
       THEN 100000.0 * sum(d / pop * peso) / sum(peso) END AS tasa_estandarizada
FROM x GROUP BY anio, codigo_region
