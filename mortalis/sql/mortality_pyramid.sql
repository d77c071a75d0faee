-- needs: star dim_person
WITH cells AS (SELECT rango_edad, sexo, CAST(min(orden_banda) AS INTEGER) AS orden_banda FROM dim_person GROUP BY ALL),
c AS (SELECT rango_edad, sexo, count(*) AS n FROM star GROUP BY ALL)
SELECT cells.rango_edad, cells.sexo, cells.orden_banda, coalesce(c.n, 0) AS defunciones,
  CASE WHEN sum(coalesce(c.n, 0)) OVER () > 0 THEN coalesce(c.n, 0) / sum(coalesce(c.n, 0)) OVER () ELSE 0.0 END AS share
FROM cells LEFT JOIN c USING (rango_edad, sexo)
