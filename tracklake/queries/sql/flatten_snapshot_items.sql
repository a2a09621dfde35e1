WITH items AS (
    SELECT playlist_id, fetched_at, (generate_subscripts(items, 1) - 1)::INT AS item_index, unnest(items) AS item
    FROM (SELECT DISTINCT ON (playlist_id, fetched_at) * FROM playlist_snapshots)
),
parsed AS (
    SELECT *, item.track AS track, item.track.album AS album,
        nullif(item.track.album.release_date, '0000') AS date_text,
        if(regexp_full_match(date_text, '\d{4}(-\d\d){0,2}') AND date_text >= '0001',
            try_cast(left(date_text || '-01-01', 10) AS DATE), NULL) AS release_date,
        if(regexp_full_match(item.added_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|\+00:00)?')
                AND item.added_at >= '0001',
            try_cast(left(item.added_at, 19) AS TIMESTAMP), NULL) AS song_added
    FROM items
)
SELECT playlist_id, fetched_at, item_index, track.id AS song_id, track.name AS song_name, track.duration_ms,
    track.popularity::BIGINT AS popularity, song_added, album.id AS album_id, album.name AS album_name, release_date,
    CASE length(date_text) WHEN 4 THEN 'year' WHEN 7 THEN 'month' WHEN 10 THEN 'day' END AS release_precision,
    album.artists[1].id AS artist_id, coalesce(len(track.artists), 0)::INT AS track_artists
FROM parsed
WHERE len(album.artists) > 0
    AND (date_text IS NULL OR release_date IS NOT NULL)
    AND (item.added_at IS NULL OR song_added IS NOT NULL)
