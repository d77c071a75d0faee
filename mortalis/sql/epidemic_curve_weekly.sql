-- needs: star dim_time
WITH w AS (SELECT anio, semana_anio, min(fecha_completa) AS inicio FROM dim_time GROUP BY ALL),
c AS (SELECT anio, semana_anio, count(*) AS n FROM star GROUP BY ALL)
SELECT w.anio, w.semana_anio, w.inicio, coalesce(c.n, 0) AS defunciones FROM w LEFT JOIN c USING (anio, semana_anio)
