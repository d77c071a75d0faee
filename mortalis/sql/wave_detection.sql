-- needs: fact dim_time
WITH c AS (SELECT fecha_id, count(*) AS n FROM fact GROUP BY 1),
s AS (SELECT t.fecha_completa AS fecha, coalesce(c.n, 0) AS n FROM dim_time t LEFT JOIN c USING (fecha_id)),
m AS (SELECT *, avg(n) OVER (ORDER BY fecha ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS suavizado FROM s),
a AS (SELECT *, max(suavizado) OVER () > 0 AND suavizado >= max(suavizado) OVER () * 0.25 AS arriba FROM m),
b AS (SELECT *, arriba AND NOT coalesce(lag(arriba) OVER (ORDER BY fecha), FALSE) AS inicio_racha FROM a),
r AS (SELECT *, sum(CAST(inicio_racha AS INTEGER)) OVER (ORDER BY fecha ROWS UNBOUNDED PRECEDING) AS racha FROM b),
u AS (SELECT *, row_number() OVER (PARTITION BY racha ORDER BY suavizado DESC, fecha) AS orden FROM r WHERE arriba),
w AS (SELECT racha, min(fecha) AS inicio, max(fecha) AS fin, count(*) AS dias, CAST(sum(n) AS BIGINT) AS defunciones,
        max(fecha) FILTER (WHERE orden = 1) AS pico, max(suavizado) FILTER (WHERE orden = 1) AS media_pico
      FROM u GROUP BY racha HAVING count(*) >= 14)
SELECT CAST(row_number() OVER (ORDER BY inicio) AS INTEGER) AS ola, inicio, pico, fin, dias, defunciones,
  CAST(media_pico AS DOUBLE) AS media_pico
FROM w
