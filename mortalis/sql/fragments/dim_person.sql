-- Ages 0..110 for each sex label; persona_id = age * 3 + sex position.
SELECT CAST(i + 1 AS INTEGER) AS persona_id,
  CASE i % 3 WHEN 0 THEN 'Hombre' WHEN 1 THEN 'Mujer' ELSE 'No especificado' END AS sexo,
  CAST(i // 3 AS INTEGER) AS edad,
  CASE WHEN i // 3 < 1 THEN 'Menor a 1 año' WHEN i // 3 <= 4 THEN '1-4 años'
       WHEN i // 3 <= 9 THEN '5-9 años' WHEN i // 3 <= 14 THEN '10-14 años'
       WHEN i // 3 <= 19 THEN '15-19 años' WHEN i // 3 <= 29 THEN '20-29 años'
       WHEN i // 3 <= 39 THEN '30-39 años' WHEN i // 3 <= 49 THEN '40-49 años'
       WHEN i // 3 <= 59 THEN '50-59 años' WHEN i // 3 <= 69 THEN '60-69 años'
       WHEN i // 3 <= 79 THEN '70-79 años' WHEN i // 3 <= 89 THEN '80-89 años' ELSE '90+ años' END AS rango_edad,
  CASE WHEN i // 3 < 15 THEN 'Infantil' WHEN i // 3 < 30 THEN 'Juvenil' WHEN i // 3 < 60 THEN 'Adulto'
       ELSE 'Adulto Mayor' END AS grupo_etario,
  CAST((i // 3) // 10 * 10 AS VARCHAR) || 's' AS decada_edad,
  CASE WHEN i // 3 < 1 THEN 0 WHEN i // 3 <= 4 THEN 1 WHEN i // 3 <= 9 THEN 5 WHEN i // 3 <= 14 THEN 10
       WHEN i // 3 <= 19 THEN 15 ELSE (i // 3) // 10 * 10 END AS orden_banda
FROM (SELECT range AS i FROM range(333))
