WITH members AS (
    SELECT DISTINCT artist_id, song_id, trim(lower(song_name), ' ') AS title, dim_songs.duration_ms
    FROM fact_songs JOIN dim_songs USING (song_id)
    WHERE dim_songs.duration_ms IS NOT NULL AND title <> ''
),
steps AS (
    SELECT *, duration_ms - lag(duration_ms) OVER (PARTITION BY artist_id, title ORDER BY duration_ms) AS step
    FROM members
),
chained AS (
    SELECT *, count(*) FILTER (step > 2000) OVER (PARTITION BY artist_id, title ORDER BY duration_ms) AS chain
    FROM steps
)
SELECT artist_id, song_id, min(song_id) OVER recording AS canonical_song_id, count(*) OVER recording AS group_size
FROM chained
WINDOW recording AS (PARTITION BY artist_id, title, chain)
QUALIFY group_size > 1
