-- needs: star
SELECT fecha_completa, anio, mes, nombre_mes, nombre_region, nombre_comuna, count(*) AS total_defunciones,
  CAST(((20000 * sum(edad_fallecimiento) + count(*)) // (2 * count(*))) / 10000.0 AS DECIMAL(14, 4)) AS edad_promedio,
  count(*) FILTER (WHERE sexo = 'Hombre') AS hombres, count(*) FILTER (WHERE sexo = 'Mujer') AS mujeres
FROM star GROUP BY fecha_completa, anio, mes, nombre_mes, nombre_region, nombre_comuna
