-- One population estimate per cell: the latest publication.
SELECT codigo_comuna, anio, sexo, grupo_etario, arg_max(poblacion, publicado) AS poblacion
FROM population_estimates GROUP BY codigo_comuna, anio, sexo, grupo_etario
