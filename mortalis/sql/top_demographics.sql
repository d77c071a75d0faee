-- needs: lines
WITH c AS (
  SELECT sexo_nombre, nombre_region,
    CASE WHEN regexp_full_match(trim(edad_cant), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND TRY_CAST(trim(edad_cant) AS DOUBLE) = floor(TRY_CAST(trim(edad_cant) AS DOUBLE))
         THEN TRY_CAST(TRY_CAST(trim(edad_cant) AS DOUBLE) AS INTEGER) END AS edad_cant
  FROM lines WHERE en_cohorte),
g AS (SELECT sexo_nombre, edad_cant, nombre_region, count(*) AS defunciones FROM c
      WHERE sexo_nombre IS NOT NULL AND edad_cant IS NOT NULL AND nombre_region IS NOT NULL
      GROUP BY ALL)
SELECT sexo_nombre, edad_cant, nombre_region, defunciones,
  CAST(row_number() OVER (ORDER BY defunciones DESC, sexo_nombre, edad_cant, nombre_region) AS INTEGER) AS posicion
FROM g ORDER BY posicion LIMIT 10
