-- needs: star
SELECT anio, mes, count(*) AS casos FROM star GROUP BY anio, mes ORDER BY anio, mes
