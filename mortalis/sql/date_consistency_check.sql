-- needs: lines
WITH t AS (
  SELECT l.record_id, l.lote, l.linea, l.anio, l.fecha_def,
    CASE WHEN regexp_full_match(trim(l.fecha_def), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           THEN CAST(try_strptime(trim(l.fecha_def), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(trim(l.fecha_def), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(l.fecha_def), '%d/%m/%Y') AS DATE) END AS fecha,
    CASE WHEN regexp_full_match(trim(l.anio), '[+-]?[0-9]+') THEN TRY_CAST(trim(l.anio) AS INTEGER) END AS anio_i
  FROM lines l),
p AS (SELECT *, CASE WHEN fecha_def IS NOT NULL AND fecha IS NULL THEN 'fecha_ilegible'
                     WHEN anio IS NOT NULL AND anio_i IS NULL THEN 'anio_ilegible'
                     WHEN fecha IS NOT NULL AND anio_i IS NOT NULL AND anio_i <> year(fecha) THEN 'anio_distinto'
                END AS problema FROM t)
SELECT DISTINCT record_id, lote, linea, anio, fecha_def, problema FROM p WHERE problema IS NOT NULL
