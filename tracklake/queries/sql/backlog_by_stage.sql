WITH unlanded AS (
    SELECT 'playlist_data_' || strftime(fetched_at, '%Y-%m-%d_%H-%M-%S') || '_' || playlist_id || '.json' AS name,
        min(fetched_at) AS since
    FROM playlist_snapshots
    WHERE items IS NOT NULL
        AND 'raw_data/to_processed/' || name NOT IN (SELECT file_path FROM raw_files)
        AND 'raw_data/processed/' || name NOT IN (SELECT file_path FROM raw_files)
    GROUP BY ALL
),
unloaded AS (
    SELECT file_path, min(arrived_at) AS since
    FROM csv_files
    WHERE regexp_matches(
            file_path, '^transformed_data/(album_data/album|artist_data/artist|songs_data/song)_transformed_'
        )
        AND regexp_full_match(right(file_path, 23), '\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv')
        AND try_strptime(right(file_path, 23), '%Y-%m-%d_%H-%M-%S.csv') IS NOT NULL
        AND file_path NOT IN (
            SELECT src_file FROM staging_albums
            UNION SELECT src_file FROM staging_artists
            UNION SELECT src_file FROM staging_songs
        )
    GROUP BY ALL
),
backlog(stage, since, is_update) AS (
    SELECT 'land', since, false FROM unlanded
    UNION ALL
    SELECT 'transform', arrived_at, false
    FROM raw_files
    WHERE starts_with(file_path, 'raw_data/to_processed/playlist_data') AND ends_with(file_path, '.json')
    UNION ALL
    SELECT 'load', since, false FROM unloaded
    UNION ALL
    SELECT 'merge_dim_albums', if(stored.album_id IS NULL, first_load, run_load), stored.album_id IS NOT NULL
    FROM (
        SELECT *, min(loaded_at) OVER (PARTITION BY album_id) AS first_load,
            min(loaded_at) OVER (PARTITION BY album_id, src_ts) AS run_load
        FROM staging_albums
        WHERE album_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY album_id
            ORDER BY src_ts DESC,
                name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST, url DESC NULLS LAST
        ) = 1
    ) latest
    LEFT JOIN dim_albums stored ON stored.album_id = latest.album_id
    WHERE stored.album_id IS NULL
        OR stored.name IS DISTINCT FROM latest.name
        OR stored.release_date IS DISTINCT FROM latest.release_date
        OR stored.total_tracks IS DISTINCT FROM latest.total_tracks
        OR stored.url IS DISTINCT FROM latest.url
    UNION ALL
    SELECT 'merge_dim_artists', if(stored.artist_id IS NULL, first_load, run_load), stored.artist_id IS NOT NULL
    FROM (
        SELECT *, min(loaded_at) OVER (PARTITION BY artist_id) AS first_load,
            min(loaded_at) OVER (PARTITION BY artist_id, src_ts) AS run_load
        FROM staging_artists
        WHERE artist_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY artist_id
            ORDER BY src_ts DESC,
                artist_name DESC NULLS LAST, external_url DESC NULLS LAST
        ) = 1
    ) latest
    LEFT JOIN dim_artists stored ON stored.artist_id = latest.artist_id
    WHERE stored.artist_id IS NULL
        OR stored.artist_name IS DISTINCT FROM latest.artist_name
        OR stored.external_url IS DISTINCT FROM latest.external_url
    UNION ALL
    SELECT 'merge_dim_songs', if(stored.song_id IS NULL, first_load, run_load), stored.song_id IS NOT NULL
    FROM (
        SELECT *, min(loaded_at) OVER (PARTITION BY song_id) AS first_load,
            min(loaded_at) OVER (PARTITION BY song_id, src_ts) AS run_load
        FROM staging_songs
        WHERE song_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY song_id
            ORDER BY src_ts DESC,
                song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
        ) = 1
    ) latest
    LEFT JOIN dim_songs stored ON stored.song_id = latest.song_id
    WHERE stored.song_id IS NULL
        OR stored.song_name IS DISTINCT FROM latest.song_name
        OR stored.duration_ms IS DISTINCT FROM latest.duration_ms
        OR stored.url IS DISTINCT FROM latest.url
    UNION ALL
    SELECT 'merge_fact_songs', min(loaded_at), false
    FROM staging_songs ANTI JOIN fact_songs USING (song_id, album_id, artist_id)
    WHERE song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL
    GROUP BY song_id, album_id, artist_id
)
SELECT stage, count(*) AS waiting, count(*) FILTER (is_update) AS updates,
    min(since) AS oldest_since, max(since) AS newest_since
FROM backlog
GROUP BY ALL
