-- needs: star pop_latest
WITH sp AS (SELECT c.codigo_comuna, c.codigo_region, CAST(y AS INTEGER) AS anio FROM communes c, range(2019, 2023) t(y)),
d AS (SELECT codigo_comuna, anio, count(*) AS n FROM star GROUP BY ALL),
p AS (SELECT codigo_comuna, anio, sum(poblacion) AS poblacion FROM pop_latest GROUP BY ALL),
x AS (SELECT sp.codigo_comuna, sp.codigo_region, sp.anio, coalesce(d.n, 0) AS defunciones,
        CAST(p.poblacion AS BIGINT) AS poblacion
      FROM sp LEFT JOIN d USING (codigo_comuna, anio) LEFT JOIN p USING (codigo_comuna, anio)
      WHERE p.poblacion > 0),
y AS (SELECT *, defunciones / poblacion AS tasa_c,
        sum(defunciones) OVER g / sum(poblacion) OVER g AS tasa_r, avg(poblacion) OVER g AS pob_media
      FROM x WINDOW g AS (PARTITION BY codigo_region, anio)),
z AS (SELECT *, greatest(0.0, sum(poblacion * pow(tasa_c - tasa_r, 2)) OVER g / sum(poblacion) OVER g
                 - tasa_r / pob_media) AS var_entre
      FROM y WINDOW g AS (PARTITION BY codigo_region, anio)),
w AS (SELECT *, CASE WHEN var_entre + tasa_r / poblacion > 0 THEN var_entre / (var_entre + tasa_r / poblacion)
                     ELSE 0.0 END AS peso FROM z)
SELECT codigo_comuna, codigo_region, anio, defunciones, poblacion, tasa_c * 100000.0 AS tasa_cruda,
  tasa_r * 100000.0 AS tasa_region, peso, (peso * tasa_c + (1 - peso) * tasa_r) * 100000.0 AS tasa_suavizada
FROM w
