-- needs: star regions
WITH sp AS (SELECT r.codigo_region, CAST(d AS DATE) AS fecha FROM regions r,
              range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY) t(d)),
c AS (SELECT codigo_region, fecha_completa AS fecha, count(*) AS n FROM star GROUP BY ALL),
s AS (SELECT sp.codigo_region, sp.fecha, coalesce(c.n, 0) AS defunciones FROM sp LEFT JOIN c USING (codigo_region, fecha))
SELECT codigo_region, fecha, defunciones,
  avg(defunciones) OVER (PARTITION BY codigo_region ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS media_7d
FROM s
