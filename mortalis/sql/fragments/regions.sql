-- Each region of the commune lookup with its current name.
SELECT codigo_region, min(nombre_region) AS nombre_region FROM communes GROUP BY codigo_region
