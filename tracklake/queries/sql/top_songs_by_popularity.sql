SELECT song_name, popularity
FROM fact_songs JOIN dim_songs USING (song_id)
QUALIFY row_number() OVER (ORDER BY popularity DESC NULLS FIRST, song_name NULLS LAST) <= 10
