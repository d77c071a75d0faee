-- needs: dim_place
SELECT * FROM dim_place
