-- needs: typed_lines
WITH t AS (SELECT fecha, CAST(timezone('UTC', recibido_en) AS DATE) AS llegada, en_cohorte FROM typed_lines
           WHERE fecha IS NOT NULL)
SELECT strftime(llegada, '%Y-%m') AS llegada, CAST(year(fecha) AS INTEGER) AS anio_defuncion,
  count(*) AS lineas, count(*) FILTER (WHERE en_cohorte) AS en_cohorte
FROM t WHERE llegada - fecha > 60 GROUP BY 1, 2
