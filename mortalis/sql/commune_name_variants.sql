WITH n AS (
  SELECT CAST(trim(cod_comuna) AS INTEGER) AS codigo_comuna, comuna FROM death_records
  WHERE regexp_full_match(trim(cod_comuna), '[+-]?[0-9]+') AND TRY_CAST(trim(cod_comuna) AS INTEGER) IS NOT NULL
    AND comuna IS NOT NULL)
SELECT codigo_comuna, CAST(count(DISTINCT comuna) AS INTEGER) AS n_variantes,
  list_sort(list_distinct(list(comuna))) AS variantes, count(*) AS lineas
FROM n GROUP BY codigo_comuna HAVING count(DISTINCT comuna) >= 2
