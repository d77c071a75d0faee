-- needs: dim_time dim_person
SELECT 'dim_tiempo' AS nombre, 'tabla' AS tipo, (SELECT count(*) FROM dim_time) AS filas
UNION ALL SELECT 'dim_ubicacion', 'tabla', CAST(0 AS BIGINT)
UNION ALL SELECT 'dim_persona', 'tabla', (SELECT count(*) FROM dim_person)
UNION ALL SELECT 'dim_diagnostico', 'tabla', CAST(0 AS BIGINT)
UNION ALL SELECT 'dim_lugar_defuncion', 'tabla', CAST(0 AS BIGINT)
UNION ALL SELECT 'fact_defunciones_covid', 'tabla', CAST(0 AS BIGINT)
UNION ALL SELECT 'agg_mensual_region', 'tabla', CAST(0 AS BIGINT)
UNION ALL SELECT 'v_resumen_diario', 'vista', CAST(0 AS BIGINT)
UNION ALL SELECT 'v_analisis_grupo_etario', 'vista', CAST(0 AS BIGINT)
