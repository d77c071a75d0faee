-- needs: lines
SELECT CAST(trim(anio) AS INTEGER) AS anio, count(*) AS defunciones
FROM lines WHERE en_cohorte AND regexp_full_match(trim(anio), '[+-]?[0-9]+')
  AND TRY_CAST(trim(anio) AS INTEGER) IS NOT NULL
GROUP BY 1 ORDER BY 1
