-- Nowcast as of 2022-12-31 over the last 90 days; delays learnt from every record that had
-- arrived: h is the share, among records that could and did arrive within k days, that took k.
WITH firsts AS (
  SELECT * FROM death_records WHERE CAST(timezone('UTC', recibido_en) AS DATE) <= DATE '2022-12-31'
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en, lote, linea) = 1),
finals AS (
  SELECT * FROM death_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY recibido_en, lote, linea) = 1),
k AS (
  SELECT fecha, greatest(0, CAST(timezone('UTC', recibido_en) AS DATE) - fecha) AS retraso FROM (
    SELECT recibido_en,
      CASE WHEN regexp_full_match(trim(fecha_def), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(fecha_def), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trim(fecha_def), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN CAST(try_strptime(trim(fecha_def), '%d/%m/%Y') AS DATE) END AS fecha
    FROM firsts) WHERE fecha <= DATE '2022-12-31'),
fin AS (
  SELECT fecha, count(*) AS definitivas FROM (
    SELECT CASE WHEN regexp_full_match(trim(fecha_def), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN CAST(try_strptime(trim(fecha_def), '%Y-%m-%d') AS DATE)
           WHEN regexp_full_match(trim(fecha_def), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN CAST(try_strptime(trim(fecha_def), '%d/%m/%Y') AS DATE) END AS fecha
    FROM finals) WHERE fecha > DATE '2022-12-31' - 90 GROUP BY fecha),
h AS (SELECT d.retraso, d.n / (SELECT count(*) FROM k WHERE k.retraso <= d.retraso
                                AND DATE '2022-12-31' - k.fecha >= d.retraso) AS h
      FROM (SELECT retraso, count(*) AS n FROM k GROUP BY retraso) d),
rec AS (SELECT fecha, count(*) AS reportadas FROM k WHERE fecha > DATE '2022-12-31' - 90 GROUP BY fecha),
sp AS (SELECT CAST(d AS DATE) AS fecha FROM range(DATE '2022-10-03', DATE '2023-01-01', INTERVAL 1 DAY) t(d)),
days AS (SELECT sp.fecha, coalesce(rec.reportadas, 0) AS reportadas,
           CAST(DATE '2022-12-31' - sp.fecha AS INTEGER) AS dias_transcurridos
         FROM sp LEFT JOIN rec USING (fecha)),
p AS (SELECT days.*, coalesce((SELECT product(1 - h.h) FROM h WHERE h.retraso > days.dias_transcurridos), 1.0)
        AS prob_reportado FROM days)
SELECT p.fecha, CAST(p.reportadas AS BIGINT) AS reportadas, p.dias_transcurridos, p.prob_reportado,
  CASE WHEN p.prob_reportado > 0 THEN p.reportadas / p.prob_reportado END AS estimadas,
  CAST(coalesce(fin.definitivas, 0) AS BIGINT) AS definitivas
FROM p LEFT JOIN fin USING (fecha)
