WITH ranked AS (
    SELECT artist_id,
        row_number() OVER (PARTITION BY artist_id ORDER BY max(popularity) DESC, song_id)::INT AS song_rank,
        song_id, max(popularity) AS popularity
    FROM fact_songs
    WHERE popularity IS NOT NULL
    GROUP BY artist_id, song_id
)
SELECT ranked.*, song_name, artist_name
FROM ranked LEFT JOIN dim_songs USING (song_id) LEFT JOIN dim_artists USING (artist_id)
WHERE song_rank <= 3
