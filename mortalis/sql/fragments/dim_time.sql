-- Calendar 2019-01-01..2022-12-31; week number counts Sunday-first weeks from 0.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS fecha_id, d AS fecha_completa,
  CAST(year(d) AS INTEGER) AS anio, CAST(month(d) AS INTEGER) AS mes, CAST(day(d) AS INTEGER) AS dia,
  CAST(quarter(d) AS INTEGER) AS trimestre, CASE WHEN month(d) <= 6 THEN 1 ELSE 2 END AS semestre,
  monthname(d) AS nombre_mes, dayname(d) AS nombre_dia, CAST(dayofweek(d) + 1 AS INTEGER) AS dia_semana,
  dayofweek(d) IN (0, 6) AS es_fin_semana, d IN (SELECT fecha FROM holidays) AS es_feriado,
  CAST(strftime(d, '%U') AS INTEGER) AS semana_anio
FROM (SELECT CAST(range AS DATE) AS d FROM range(DATE '2019-01-01', DATE '2023-01-01', INTERVAL 1 DAY))
