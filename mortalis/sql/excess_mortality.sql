-- needs: current_typed
WITH m AS (SELECT CAST(y AS INTEGER) AS anio, CAST(mo AS INTEGER) AS mes FROM range(2015, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS n
      FROM current_typed WHERE fecha IS NOT NULL GROUP BY ALL),
f AS (SELECT m.anio, m.mes, coalesce(c.n, 0) AS n FROM m LEFT JOIN c USING (anio, mes)),
e AS (SELECT mes, sum(n) / 5.0 AS esperadas FROM f WHERE anio BETWEEN 2015 AND 2019 GROUP BY mes)
SELECT f.anio, f.mes, f.n AS observadas, e.esperadas, f.n - e.esperadas AS exceso,
  CASE WHEN e.esperadas <> 0 THEN (f.n - e.esperadas) / e.esperadas END AS p_score
FROM f JOIN e USING (mes) WHERE f.anio BETWEEN 2020 AND 2022
