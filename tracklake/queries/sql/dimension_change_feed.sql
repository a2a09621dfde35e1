WITH latest_albums AS (
    SELECT album_id, name, release_date, total_tracks, url
    FROM staging_albums
    WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY src_ts DESC,
            name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST,
            url DESC NULLS LAST
    ) = 1
),
latest_artists AS (
    SELECT artist_id, artist_name, external_url
    FROM staging_artists
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY src_ts DESC,
            artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
),
latest_songs AS (
    SELECT song_id, song_name, duration_ms, url
    FROM staging_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY src_ts DESC,
            song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
),
compared AS (
    SELECT 'dim_albums' AS table_name, after.album_id AS record_id, before.album_id IS NULL AS is_new,
        concat_ws(',',
            if(before.name IS DISTINCT FROM after.name, 'name', NULL),
            if(before.release_date IS DISTINCT FROM after.release_date, 'release_date', NULL),
            if(before.total_tracks IS DISTINCT FROM after.total_tracks, 'total_tracks', NULL),
            if(before.url IS DISTINCT FROM after.url, 'url', NULL)
        ) AS differing,
        before.name AS old_name, after.name AS new_name
    FROM latest_albums AS after LEFT JOIN dim_albums AS before ON before.album_id = after.album_id
    UNION ALL
    SELECT 'dim_artists' AS table_name, after.artist_id AS record_id, before.artist_id IS NULL AS is_new,
        concat_ws(',',
            if(before.artist_name IS DISTINCT FROM after.artist_name, 'artist_name', NULL),
            if(before.external_url IS DISTINCT FROM after.external_url, 'external_url', NULL)
        ) AS differing,
        before.artist_name AS old_name, after.artist_name AS new_name
    FROM latest_artists AS after LEFT JOIN dim_artists AS before ON before.artist_id = after.artist_id
    UNION ALL
    SELECT 'dim_songs' AS table_name, after.song_id AS record_id, before.song_id IS NULL AS is_new,
        concat_ws(',',
            if(before.song_name IS DISTINCT FROM after.song_name, 'song_name', NULL),
            if(before.duration_ms IS DISTINCT FROM after.duration_ms, 'duration_ms', NULL),
            if(before.url IS DISTINCT FROM after.url, 'url', NULL)
        ) AS differing,
        before.song_name AS old_name, after.song_name AS new_name
    FROM latest_songs AS after LEFT JOIN dim_songs AS before ON before.song_id = after.song_id
)
SELECT table_name, record_id, if(is_new, 'INSERT', 'UPDATE') AS action, if(is_new, NULL, differing) AS changed_columns,
    old_name, new_name
FROM compared
WHERE is_new OR differing <> ''
