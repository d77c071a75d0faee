-- needs: star
SELECT codigo_comuna, anio, nombre_comuna,
  count(*) FILTER (WHERE mes = 1) AS mes_01,
  count(*) FILTER (WHERE mes = 2) AS mes_02,
  count(*) FILTER (WHERE mes = 3) AS mes_03,
  count(*) FILTER (WHERE mes = 4) AS mes_04,
  count(*) FILTER (WHERE mes = 5) AS mes_05,
  count(*) FILTER (WHERE mes = 6) AS mes_06,
  count(*) FILTER (WHERE mes = 7) AS mes_07,
  count(*) FILTER (WHERE mes = 8) AS mes_08,
  count(*) FILTER (WHERE mes = 9) AS mes_09,
  count(*) FILTER (WHERE mes = 10) AS mes_10,
  count(*) FILTER (WHERE mes = 11) AS mes_11,
  count(*) FILTER (WHERE mes = 12) AS mes_12
FROM star GROUP BY codigo_comuna, anio, nombre_comuna
