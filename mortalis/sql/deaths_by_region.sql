-- needs: star
SELECT nombre_region, count(*) AS defunciones FROM star GROUP BY nombre_region
ORDER BY defunciones DESC, nombre_region
