WITH latest_songs AS (
    SELECT song_id, song_name, duration_ms, url
    FROM staging_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY src_ts DESC,
            song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
)
SELECT * FROM latest_songs
UNION ALL
SELECT * FROM dim_songs ANTI JOIN latest_songs USING (song_id)
