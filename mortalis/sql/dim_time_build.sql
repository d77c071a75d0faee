-- needs: dim_time
SELECT * FROM dim_time
