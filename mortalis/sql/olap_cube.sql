-- needs: star
SELECT anio, zona_geografica, sexo, CAST(grouping(anio, zona_geografica, sexo) AS INTEGER) AS nivel,
  count(*) AS defunciones
FROM star GROUP BY CUBE (anio, zona_geografica, sexo)
