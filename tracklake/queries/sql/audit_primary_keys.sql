WITH keys(table_name, key_value) AS (
    SELECT 'staging_albums', album_id FROM staging_albums
    UNION ALL
    SELECT 'staging_artists', artist_id FROM staging_artists
    UNION ALL
    SELECT 'staging_songs', song_id FROM staging_songs
    UNION ALL
    SELECT 'dim_albums', album_id FROM dim_albums
    UNION ALL
    SELECT 'dim_artists', artist_id FROM dim_artists
    UNION ALL
    SELECT 'dim_songs', song_id FROM dim_songs
    UNION ALL
    SELECT 'fact_songs', song_id FROM fact_songs
)
SELECT table_name, key_value, count(*) AS row_count
FROM keys
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
