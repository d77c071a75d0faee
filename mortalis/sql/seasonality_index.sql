-- needs: fact
WITH m AS (SELECT y AS anio, mo AS mes FROM range(2019, 2023) a(y), range(1, 13) b(mo)),
c AS (SELECT anio, CAST(fecha_id // 100 % 100 AS INTEGER) AS mes, count(*) AS n FROM fact GROUP BY ALL),
s AS (SELECT m.mes, avg(coalesce(c.n, 0)) AS media_mensual FROM m LEFT JOIN c USING (anio, mes) GROUP BY m.mes)
SELECT CAST(mes AS INTEGER) AS mes, media_mensual,
  CASE WHEN avg(media_mensual) OVER () <> 0 THEN media_mensual / avg(media_mensual) OVER () END AS indice
FROM s
