-- needs: star
WITH d AS (SELECT anio, mes, codigo_region, count(*) AS defunciones FROM star
           WHERE es_establecimiento_salud GROUP BY ALL),
b AS (SELECT codigo_region, CAST(sum(camas) AS BIGINT) AS camas FROM communes GROUP BY 1)
SELECT d.anio, d.mes, d.codigo_region, d.defunciones, b.camas,
  CASE WHEN b.camas > 0 THEN d.defunciones / b.camas END AS por_cama
FROM d LEFT JOIN b USING (codigo_region)
