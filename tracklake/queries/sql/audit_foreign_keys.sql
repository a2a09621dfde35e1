WITH unmatched(child_table, column_name, missing_id, parent_table) AS (
    SELECT 'staging_songs', 'album_id', album_id, 'staging_albums'
    FROM staging_songs ANTI JOIN staging_albums USING (album_id)
    UNION ALL
    SELECT 'staging_songs', 'artist_id', artist_id, 'staging_artists'
    FROM staging_songs ANTI JOIN staging_artists USING (artist_id)
    UNION ALL
    SELECT 'fact_songs', 'album_id', album_id, 'dim_albums'
    FROM fact_songs ANTI JOIN dim_albums USING (album_id)
    UNION ALL
    SELECT 'fact_songs', 'artist_id', artist_id, 'dim_artists'
    FROM fact_songs ANTI JOIN dim_artists USING (artist_id)
    UNION ALL
    SELECT 'fact_songs', 'song_id', song_id, 'dim_songs'
    FROM fact_songs ANTI JOIN dim_songs USING (song_id)
)
SELECT *, count(*) AS row_count
FROM unmatched
WHERE missing_id IS NOT NULL
GROUP BY ALL
