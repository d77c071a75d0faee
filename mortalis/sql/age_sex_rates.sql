-- needs: star pop_latest
WITH sp AS (SELECT CAST(y AS INTEGER) AS anio, s.sexo, g.grupo_etario FROM range(2019, 2023) t(y),
              (VALUES ('Hombre'), ('Mujer')) s(sexo),
              (VALUES ('Infantil'), ('Juvenil'), ('Adulto'), ('Adulto Mayor')) g(grupo_etario)),
d AS (SELECT anio, sexo, grupo_etario, count(*) AS d FROM star WHERE sexo IN ('Hombre', 'Mujer') GROUP BY ALL),
p AS (SELECT anio, sexo, grupo_etario, sum(poblacion) AS poblacion FROM pop_latest GROUP BY ALL)
SELECT sp.anio, sp.sexo, sp.grupo_etario, coalesce(d.d, 0) AS defunciones, CAST(p.poblacion AS BIGINT) AS poblacion,
  CASE WHEN p.poblacion <> 0 THEN coalesce(d.d, 0) * 100000.0 / p.poblacion END AS tasa_100k
FROM sp LEFT JOIN d USING (anio, sexo, grupo_etario) LEFT JOIN p USING (anio, sexo, grupo_etario)
