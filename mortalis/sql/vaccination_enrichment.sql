-- needs: star dim_location
WITH m AS (SELECT anio, mes, ubicacion_id, CAST(count(*) AS INTEGER) AS total_defunciones FROM star GROUP BY ALL),
v AS (SELECT DISTINCT * FROM vaccinations WHERE dosis = 2)
SELECT m.anio, m.mes, l.codigo_comuna, m.total_defunciones,
  CAST(coalesce((SELECT sum(coalesce(v.personas, 0)) FROM v WHERE v.codigo_comuna = l.codigo_comuna
                  AND v.semana <= last_day(make_date(m.anio, m.mes, 1))), 0) AS BIGINT) AS vacunados,
  CASE WHEN l.poblacion_estimada > 0 THEN
    coalesce((SELECT sum(coalesce(v.personas, 0)) FROM v WHERE v.codigo_comuna = l.codigo_comuna
              AND v.semana <= last_day(make_date(m.anio, m.mes, 1))), 0) / l.poblacion_estimada END AS cobertura
FROM m JOIN dim_location l USING (ubicacion_id)
