-- needs: dim_location
SELECT * FROM dim_location
