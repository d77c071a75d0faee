-- needs: star
WITH d AS (SELECT fecha_completa, count(*) AS n, sum(edad_fallecimiento) AS s FROM star GROUP BY 1),
j AS (SELECT w.ola, w.fecha_inicio, w.fecha_fin, d.fecha_completa, d.n, d.s FROM waves w
      LEFT JOIN d ON d.fecha_completa BETWEEN w.fecha_inicio AND w.fecha_fin)
SELECT ola, fecha_inicio, fecha_fin, CAST(coalesce(sum(n), 0) AS BIGINT) AS defunciones,
  CAST(sum(s) AS DOUBLE) / sum(n) AS edad_promedio,
  arg_max(fecha_completa, n * 100000 - (fecha_completa - DATE '1900-01-01')) AS dia_pico,
  CAST(coalesce(max(n), 0) AS BIGINT) AS defunciones_pico
FROM j GROUP BY ola, fecha_inicio, fecha_fin
