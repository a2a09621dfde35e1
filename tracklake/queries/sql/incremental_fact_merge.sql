WITH first_seen AS (
    SELECT song_id, album_id, artist_id, popularity, duration_ms, song_added, loaded_at AS inserted_at
    FROM staging_songs
    WHERE song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, album_id, artist_id
        ORDER BY loaded_at, src_ts, popularity NULLS LAST, duration_ms NULLS LAST, song_added NULLS LAST
    ) = 1
)
SELECT * FROM fact_songs
UNION ALL BY NAME
SELECT * FROM first_seen ANTI JOIN fact_songs USING (song_id, album_id, artist_id)
