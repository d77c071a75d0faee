-- needs: fact dim_time
WITH c AS (SELECT fecha_id, count(*) AS n FROM fact GROUP BY 1),
d AS (SELECT CASE WHEN es_feriado THEN 'feriado' WHEN es_fin_semana THEN 'fin_de_semana' ELSE 'laborable' END AS tipo_dia,
        coalesce(c.n, 0) AS n FROM dim_time LEFT JOIN c USING (fecha_id))
SELECT tipo_dia, count(*) AS dias, CAST(sum(n) AS BIGINT) AS defunciones, sum(n) / count(*) AS media_diaria
FROM d GROUP BY tipo_dia
