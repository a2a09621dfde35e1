SELECT name, popularity
FROM fact_songs JOIN dim_albums USING (album_id)
