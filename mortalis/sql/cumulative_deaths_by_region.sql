-- needs: star regions
WITH sp AS (SELECT r.codigo_region, CAST(y AS INTEGER) AS anio, CAST(mo AS INTEGER) AS mes
            FROM regions r, range(2019, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT codigo_region, anio, mes, count(*) AS n FROM star GROUP BY ALL),
s AS (SELECT sp.*, coalesce(c.n, 0) AS defunciones FROM sp LEFT JOIN c USING (codigo_region, anio, mes))
SELECT codigo_region, anio, mes, defunciones,
  CAST(sum(defunciones) OVER (PARTITION BY codigo_region ORDER BY anio, mes ROWS UNBOUNDED PRECEDING) AS BIGINT) AS acumuladas
FROM s
