-- needs: fact dim_location
WITH d AS (SELECT ubicacion_id, count(*) AS n FROM fact GROUP BY 1),
c AS (SELECT CAST(l.densidad_poblacional AS DOUBLE) AS dens, CAST(l.poblacion_estimada AS DOUBLE) AS pop,
        CAST(coalesce(d.n, 0) AS DOUBLE) AS n
      FROM dim_location l LEFT JOIN d USING (ubicacion_id)
      WHERE l.densidad_poblacional IS NOT NULL AND l.poblacion_estimada > 0),
t AS (SELECT *, n * 100000.0 / pop AS tasa FROM c)
SELECT count(*) AS n_comunas,
  CASE WHEN count(*) >= 2 AND stddev_samp(dens) * stddev_samp(tasa) > 0
       THEN covar_samp(dens, tasa) / (stddev_samp(dens) * stddev_samp(tasa)) END AS pearson,
  CASE WHEN sum(pop) FILTER (WHERE dens >= 150) > 0
       THEN sum(n) FILTER (WHERE dens >= 150) * 100000.0 / sum(pop) FILTER (WHERE dens >= 150) END AS tasa_urbana,
  CASE WHEN sum(pop) FILTER (WHERE dens < 150) > 0
       THEN sum(n) FILTER (WHERE dens < 150) * 100000.0 / sum(pop) FILTER (WHERE dens < 150) END AS tasa_rural
FROM t
