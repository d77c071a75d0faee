SELECT 'death_records' AS tabla, 'sexo_nombre' AS columna,
  count(*) FILTER (WHERE sexo_nombre NOT IN ('Hombre', 'Mujer', 'No especificado')) AS violaciones FROM death_records
UNION ALL SELECT 'death_records', 'edad_tipo', count(*) FILTER (WHERE edad_tipo NOT IN ('1', '2', '3', '4')) FROM death_records
UNION ALL SELECT 'death_records', 'lugar_defuncion',
  count(*) FILTER (WHERE lugar_defuncion NOT IN ('Hospital o Clínica', 'Domicilio', 'Otro', 'No especificado')) FROM death_records
UNION ALL SELECT 'communes', 'zona_geografica',
  count(*) FILTER (WHERE zona_geografica NOT IN ('Norte', 'Centro', 'Sur', 'Austral')) FROM communes
UNION ALL SELECT 'population_estimates', 'grupo_etario',
  count(*) FILTER (WHERE grupo_etario NOT IN ('Infantil', 'Juvenil', 'Adulto', 'Adulto Mayor')) FROM population_estimates
