WITH latest_albums AS (
    SELECT album_id, name, release_date, total_tracks, url, src_ts AS version_ts
    FROM staging_albums
    WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY src_ts DESC,
            name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST,
            url DESC NULLS LAST
    ) = 1
),
albums AS (
    SELECT * FROM latest_albums
    UNION ALL BY NAME
    SELECT * FROM dim_albums ANTI JOIN latest_albums USING (album_id)
),
latest_artists AS (
    SELECT artist_id, artist_name, external_url, src_ts AS version_ts
    FROM staging_artists
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY src_ts DESC,
            artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
),
artists AS (
    SELECT * FROM latest_artists
    UNION ALL BY NAME
    SELECT * FROM dim_artists ANTI JOIN latest_artists USING (artist_id)
),
latest_songs AS (
    SELECT song_id, song_name, duration_ms, url, src_ts AS version_ts
    FROM staging_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY src_ts DESC,
            song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
),
songs AS (
    SELECT * FROM latest_songs
    UNION ALL BY NAME
    SELECT * FROM dim_songs ANTI JOIN latest_songs USING (song_id)
)
SELECT 'dim_albums' AS table_name, album_id AS record_id, name, url, release_date, total_tracks,
    NULL::BIGINT AS duration_ms, version_ts
FROM albums
UNION ALL
SELECT 'dim_artists', artist_id, artist_name, external_url, NULL, NULL, NULL, version_ts FROM artists
UNION ALL
SELECT 'dim_songs', song_id, song_name, url, NULL, NULL, duration_ms, version_ts FROM songs
