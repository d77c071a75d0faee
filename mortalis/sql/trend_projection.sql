-- needs: star regions
WITH sp AS (SELECT r.codigo_region, y AS anio, mo AS mes FROM regions r, range(2019, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT codigo_region, anio, mes, count(*) AS n FROM star GROUP BY ALL),
s AS (SELECT sp.codigo_region, CAST((sp.anio - 2019) * 12 + sp.mes - 1 AS DOUBLE) AS x,
        CAST(coalesce(c.n, 0) AS DOUBLE) AS y FROM sp LEFT JOIN c USING (codigo_region, anio, mes)),
f AS (SELECT codigo_region, regr_slope(y, x) AS pendiente, regr_intercept(y, x) AS intercepto FROM s GROUP BY 1)
SELECT codigo_region, CAST(2019 + x // 12 AS INTEGER) AS anio, CAST(x % 12 + 1 AS INTEGER) AS mes, pendiente, intercepto,
  greatest(0.0, intercepto + pendiente * x) AS proyeccion
FROM f, range(48, 54) t(x)
