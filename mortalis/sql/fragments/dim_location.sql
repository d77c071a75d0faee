-- needs: pop_latest
-- Commune dimension: 2022 population and density rounded half up to two decimals.
SELECT CAST(row_number() OVER (ORDER BY c.codigo_comuna) AS INTEGER) AS ubicacion_id,
  c.codigo_comuna, c.nombre_comuna, c.codigo_region, c.nombre_region, c.zona_geografica,
  c.es_capital_regional, CAST(p.pob AS INTEGER) AS poblacion_estimada, c.superficie_km2,
  CASE WHEN c.superficie_km2 <> 0 AND p.pob IS NOT NULL THEN
    CAST(CAST((2 * p.pob * 10000 + CAST(c.superficie_km2 * 100 AS BIGINT))
              // (2 * CAST(c.superficie_km2 * 100 AS BIGINT)) AS DECIMAL(18, 0)) * CAST(0.01 AS DECIMAL(3, 2))
         AS DECIMAL(10, 2)) END AS densidad_poblacional
FROM communes c
LEFT JOIN (SELECT codigo_comuna, sum(poblacion) AS pob FROM pop_latest WHERE anio = 2022 GROUP BY 1) p
  USING (codigo_comuna)
