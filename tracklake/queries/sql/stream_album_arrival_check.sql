WITH songs AS (
    SELECT src_ts, album_id, min(loaded_at) AS songs_loaded_at
    FROM staging_songs
    WHERE album_id IS NOT NULL
    GROUP BY ALL
),
albums AS (
    SELECT src_ts, album_id, min(loaded_at) AS album_loaded_at FROM staging_albums GROUP BY ALL
)
SELECT *,
    CASE
        WHEN album_loaded_at IS NULL THEN 'missing'
        WHEN album_loaded_at > songs_loaded_at + INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time'
    END AS status
FROM songs LEFT JOIN albums USING (src_ts, album_id)
