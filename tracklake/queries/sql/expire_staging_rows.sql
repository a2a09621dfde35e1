SELECT 'staging_songs' AS table_name, song_id AS record_id, song_name AS record_name, album_id, artist_id, popularity,
    src_file, src_ts, loaded_at
FROM staging_songs
QUALIFY loaded_at >= '2024-02-26'
    OR song_id IS NOT NULL AND rank() OVER (
        PARTITION BY song_id
        ORDER BY src_ts DESC, song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
    OR song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL AND rank() OVER (
        PARTITION BY song_id, album_id, artist_id
        ORDER BY src_ts, popularity NULLS LAST, duration_ms NULLS LAST, song_added NULLS LAST
    ) = 1
UNION ALL
SELECT 'staging_albums', album_id, name, NULL, NULL, NULL, src_file, src_ts, loaded_at
FROM staging_albums
QUALIFY loaded_at >= '2024-02-26'
    OR album_id IS NOT NULL AND rank() OVER (
        PARTITION BY album_id
        ORDER BY src_ts DESC,
            name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
UNION ALL
SELECT 'staging_artists', artist_id, artist_name, NULL, NULL, NULL, src_file, src_ts, loaded_at
FROM staging_artists
QUALIFY loaded_at >= '2024-02-26'
    OR artist_id IS NOT NULL AND rank() OVER (
        PARTITION BY artist_id ORDER BY src_ts DESC, artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
