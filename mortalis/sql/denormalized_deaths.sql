-- needs: star
SELECT defuncion_id, fecha_completa, anio, mes, codigo_comuna, nombre_comuna, nombre_region, zona_geografica,
  sexo, edad, grupo_etario, rango_edad, codigo_diag, tipo_covid, tipo_lugar, es_establecimiento_salud
FROM star
