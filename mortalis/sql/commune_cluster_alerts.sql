-- needs: star dim_time pop_latest
-- Every run of weeks that starts and ends with a death is compared with its expectation.
WITH weeks AS (SELECT anio, semana_anio, min(fecha_completa) AS inicio, max(fecha_completa) AS fin,
    row_number() OVER (ORDER BY anio, semana_anio) AS k FROM dim_time GROUP BY anio, semana_anio),
people AS (SELECT codigo_comuna, codigo_region, anio, sum(poblacion) AS p
    FROM pop_latest JOIN communes USING (codigo_comuna) GROUP BY ALL HAVING sum(poblacion) > 0),
deaths AS (SELECT codigo_comuna, anio, semana_anio, count(*) AS n FROM star GROUP BY ALL),
counted AS (SELECT codigo_comuna, codigo_region, k, coalesce(n, 0) AS n,
    p / sum(p) OVER (PARTITION BY codigo_region, k) * sum(coalesce(n, 0)) OVER (PARTITION BY codigo_region, k) AS e
    FROM people JOIN weeks USING (anio) LEFT JOIN deaths USING (codigo_comuna, anio, semana_anio)),
ends AS (SELECT codigo_comuna, k FROM counted WHERE n > 0),
runs AS (SELECT a.codigo_comuna, a.k AS k1, b.k AS k2, sum(c.n) AS c, sum(c.e) AS e
    FROM ends a JOIN ends b ON a.codigo_comuna = b.codigo_comuna AND a.k <= b.k
    JOIN counted c ON c.codigo_comuna = a.codigo_comuna AND c.k BETWEEN a.k AND b.k GROUP BY ALL),
rated AS (SELECT *, c * ln(c / e) - (c - e) AS llr FROM runs WHERE c > e + 1e-9),
best AS (SELECT * FROM rated
    QUALIFY row_number() OVER (PARTITION BY codigo_comuna ORDER BY round(llr, 6) DESC, k1, k2) = 1)
SELECT codigo_comuna, a.inicio, b.fin, CAST(c AS BIGINT) AS observadas, e AS esperadas, llr,
  llr > ln((SELECT count(*) FROM communes) * (SELECT count(*) * (count(*) + 1) / 2 FROM weeks) / 0.05) AS alerta
FROM best JOIN weeks a ON a.k = k1 JOIN weeks b ON b.k = k2
