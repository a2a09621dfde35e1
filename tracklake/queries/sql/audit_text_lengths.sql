WITH texts AS (
    FROM (SELECT 'staging_albums' AS table_name, album_id AS record_id, album_id, name, url FROM staging_albums)
    UNPIVOT (text FOR column_name IN (album_id, name, url))
    UNION ALL
    FROM (SELECT 'staging_artists' AS table_name, artist_id AS record_id, artist_id, artist_name, external_url
        FROM staging_artists)
    UNPIVOT (text FOR column_name IN (artist_id, artist_name, external_url))
    UNION ALL
    FROM (SELECT 'staging_songs' AS table_name, song_id AS record_id, song_id, song_name, url, album_id, artist_id
        FROM staging_songs)
    UNPIVOT (text FOR column_name IN (song_id, song_name, url, album_id, artist_id))
    UNION ALL
    FROM (SELECT 'dim_albums' AS table_name, album_id AS record_id, album_id, name, url FROM dim_albums)
    UNPIVOT (text FOR column_name IN (album_id, name, url))
    UNION ALL
    FROM (SELECT 'dim_artists' AS table_name, artist_id AS record_id, artist_id, artist_name, external_url
        FROM dim_artists)
    UNPIVOT (text FOR column_name IN (artist_id, artist_name, external_url))
    UNION ALL
    FROM (SELECT 'dim_songs' AS table_name, song_id AS record_id, song_id, song_name, url FROM dim_songs)
    UNPIVOT (text FOR column_name IN (song_id, song_name, url))
    UNION ALL
    FROM (SELECT 'fact_songs' AS table_name, song_id AS record_id, song_id, album_id, artist_id FROM fact_songs)
    UNPIVOT (text FOR column_name IN (song_id, album_id, artist_id))
)
SELECT table_name, column_name, record_id, if(ends_with(column_name, '_id'), 22, 100) AS allowed_length,
    max(length(text))::INT AS longest, count(*) AS row_count
FROM texts
WHERE length(text) > allowed_length
GROUP BY ALL
