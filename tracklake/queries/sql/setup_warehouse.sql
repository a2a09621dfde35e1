WITH profiles(table_name, row_count, filled, names) AS (
    SELECT 'staging.albums', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['album_id', 'name', 'release_date', 'total_tracks', 'url', 'src_file', 'src_ts', 'loaded_at']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM staging_albums)
    UNION ALL
    SELECT 'staging.artists', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['artist_id', 'artist_name', 'external_url', 'src_file', 'src_ts', 'loaded_at']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM staging_artists)
    UNION ALL
    SELECT 'staging.songs', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['song_id', 'song_name', 'duration_ms', 'url', 'popularity', 'song_added', 'album_id', 'artist_id',
            'src_file', 'src_ts', 'loaded_at']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM staging_songs)
    UNION ALL
    SELECT 'analytics.dim_albums', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['album_id', 'name', 'release_date', 'total_tracks', 'url']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_albums)
    UNION ALL
    SELECT 'analytics.dim_artists', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['artist_id', 'artist_name', 'external_url']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_artists)
    UNION ALL
    SELECT 'analytics.dim_songs', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['song_id', 'song_name', 'duration_ms', 'url']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_songs)
    UNION ALL
    SELECT 'analytics.fact_songs', total, list_value(*COLUMNS(* EXCLUDE total)),
        ['song_id', 'album_id', 'artist_id', 'popularity', 'duration_ms', 'song_added']
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM fact_songs)
)
SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_index, row_count,
    row_count - unnest(filled) AS null_count
FROM profiles
