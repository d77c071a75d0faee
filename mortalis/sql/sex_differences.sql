-- needs: star dim_person
WITH g AS (SELECT DISTINCT grupo_etario FROM dim_person),
a AS (SELECT grupo_etario, count(*) FILTER (WHERE sexo = 'Hombre') AS hombres,
        count(*) FILTER (WHERE sexo = 'Mujer') AS mujeres,
        avg(edad_fallecimiento) FILTER (WHERE sexo = 'Hombre') AS edad_hombres,
        avg(edad_fallecimiento) FILTER (WHERE sexo = 'Mujer') AS edad_mujeres
      FROM star GROUP BY 1)
SELECT g.grupo_etario, coalesce(a.hombres, 0) AS hombres, coalesce(a.mujeres, 0) AS mujeres,
  CASE WHEN coalesce(a.mujeres, 0) > 0 THEN a.hombres / a.mujeres END AS razon,
  a.edad_hombres, a.edad_mujeres, a.edad_hombres - a.edad_mujeres AS brecha
FROM g LEFT JOIN a USING (grupo_etario)
