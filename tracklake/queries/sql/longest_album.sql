WITH totals AS (
    SELECT name AS album_name, sum(dim_songs.duration_ms)::BIGINT AS total_duration_ms
    FROM fact_songs JOIN dim_songs USING (song_id) JOIN dim_albums USING (album_id)
    GROUP BY ALL
)
SELECT *
FROM totals
QUALIFY row_number() OVER (ORDER BY total_duration_ms DESC NULLS FIRST, album_name NULLS LAST) = 1
