SELECT artist_name, sum(dim_songs.duration_ms)::BIGINT AS total_duration_ms
FROM fact_songs JOIN dim_songs USING (song_id) JOIN dim_artists USING (artist_id)
GROUP BY ALL
