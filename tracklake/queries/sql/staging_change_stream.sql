SELECT 'staging_albums' AS table_name, 'INSERT' AS action, album_id AS record_id, name AS record_name,
    src_file, src_ts, loaded_at
FROM staging_albums
UNION ALL
SELECT 'staging_artists', 'INSERT', artist_id, artist_name, src_file, src_ts, loaded_at FROM staging_artists
UNION ALL
SELECT 'staging_songs', 'INSERT', song_id, song_name, src_file, src_ts, loaded_at FROM staging_songs
