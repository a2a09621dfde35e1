WITH albums AS (
    SELECT album_id, name, release_date, total_tracks, url
    FROM staging_albums
    WHERE album_id IS NOT NULL
        AND loaded_at < TIMESTAMP '2024-02-19'
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY src_ts DESC,
            name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST,
            url DESC NULLS LAST
    ) = 1
),
artists AS (
    SELECT artist_id, artist_name, external_url
    FROM staging_artists
    WHERE artist_id IS NOT NULL
        AND loaded_at < TIMESTAMP '2024-02-19'
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY src_ts DESC,
            artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
),
songs AS (
    SELECT song_id, song_name, duration_ms, url
    FROM staging_songs
    WHERE song_id IS NOT NULL
        AND loaded_at < TIMESTAMP '2024-02-19'
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY src_ts DESC,
            song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
),
facts AS (
    SELECT song_id, album_id, artist_id, popularity, duration_ms, song_added
    FROM staging_songs
    WHERE song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL
        AND loaded_at < TIMESTAMP '2024-02-19'
    QUALIFY row_number() OVER (
        PARTITION BY song_id, album_id, artist_id
        ORDER BY src_ts, popularity NULLS LAST, duration_ms NULLS LAST, song_added NULLS LAST
    ) = 1
)
SELECT facts.*, song_name, name AS album_name, artist_name
FROM facts
LEFT JOIN songs USING (song_id)
LEFT JOIN albums USING (album_id)
LEFT JOIN artists USING (artist_id)
