-- needs: fact dim_time dim_location dim_person dim_diagnosis dim_place
-- Facts widened with every dimension attribute the reports use.
SELECT f.*, t.fecha_completa, t.mes, t.trimestre, t.nombre_mes, t.semana_anio,
  l.codigo_comuna, l.nombre_comuna, l.codigo_region, l.nombre_region, l.zona_geografica,
  p.sexo, p.edad, p.rango_edad, p.grupo_etario, d.codigo_diag, d.tipo_covid, g.tipo_lugar,
  g.es_establecimiento_salud
FROM fact f JOIN dim_time t USING (fecha_id) JOIN dim_location l USING (ubicacion_id)
JOIN dim_person p USING (persona_id) JOIN dim_diagnosis d USING (diagnostico_id)
JOIN dim_place g USING (lugar_id)
