-- needs: dim_diagnosis
SELECT * FROM dim_diagnosis
