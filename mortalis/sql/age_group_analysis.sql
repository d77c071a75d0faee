-- needs: star
SELECT anio, trimestre, grupo_etario, sexo, zona_geografica, count(*) AS total_defunciones,
  CAST(((20000 * sum(edad_fallecimiento) + count(*)) // (2 * count(*))) / 10000.0 AS DECIMAL(14, 4)) AS edad_promedio
FROM star GROUP BY anio, trimestre, grupo_etario, sexo, zona_geografica
