-- needs: dim_person
SELECT * EXCLUDE (orden_banda) FROM dim_person
