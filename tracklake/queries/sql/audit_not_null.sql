WITH ids(table_name, column_name, src_file, id) AS (
    SELECT 'staging_albums', 'album_id', src_file, album_id FROM staging_albums
    UNION ALL
    SELECT 'staging_artists', 'artist_id', src_file, artist_id FROM staging_artists
    UNION ALL
    SELECT 'staging_songs', 'song_id', src_file, song_id FROM staging_songs
    UNION ALL
    SELECT 'staging_songs', 'album_id', src_file, album_id FROM staging_songs
    UNION ALL
    SELECT 'staging_songs', 'artist_id', src_file, artist_id FROM staging_songs
)
SELECT table_name, column_name, src_file, count(*) - count(id) AS null_rows, count(*) AS file_rows
FROM ids
GROUP BY ALL
HAVING count(id) < count(*)
