-- needs: lines
SELECT count(*) AS lineas FROM lines WHERE en_cohorte
