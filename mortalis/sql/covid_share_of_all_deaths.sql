-- needs: current_typed
WITH m AS (SELECT CAST(y AS INTEGER) AS anio, CAST(mo AS INTEGER) AS mes FROM range(2020, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, count(*) AS total,
        count(*) FILTER (WHERE en_cohorte) AS covid
      FROM current_typed WHERE fecha BETWEEN DATE '2020-01-01' AND DATE '2022-12-31' GROUP BY ALL)
SELECT m.anio, m.mes, coalesce(c.total, 0) AS total, coalesce(c.covid, 0) AS covid,
  CASE WHEN coalesce(c.total, 0) > 0 THEN c.covid / c.total END AS share
FROM m LEFT JOIN c USING (anio, mes)
