-- needs: current_typed regions
WITH m AS (SELECT r.codigo_region, CAST(y AS INTEGER) AS anio, CAST(mo AS INTEGER) AS mes
           FROM regions r, range(2015, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT co.codigo_region, CAST(year(t.fecha) AS INTEGER) AS anio, CAST(month(t.fecha) AS INTEGER) AS mes,
        count(*) AS n
      FROM current_typed t JOIN communes co ON t.codigo_comuna = co.codigo_comuna
      WHERE t.fecha IS NOT NULL GROUP BY ALL),
f AS (SELECT m.codigo_region, m.anio, m.mes, coalesce(c.n, 0) AS n FROM m LEFT JOIN c USING (codigo_region, anio, mes)),
e AS (SELECT codigo_region, mes, sum(n) / 5.0 AS esperadas FROM f WHERE anio BETWEEN 2015 AND 2019 GROUP BY ALL)
SELECT f.codigo_region, f.anio, f.mes, f.n AS observadas, e.esperadas, f.n - e.esperadas AS exceso,
  CASE WHEN e.esperadas <> 0 THEN (f.n - e.esperadas) / e.esperadas END AS p_score
FROM f JOIN e USING (codigo_region, mes) WHERE f.anio BETWEEN 2020 AND 2022
