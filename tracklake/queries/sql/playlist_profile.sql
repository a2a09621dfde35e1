WITH latest AS (
    SELECT playlist_id, fetched_at, items
    FROM playlist_snapshots
    WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC) = 1
),
parsed AS (
    SELECT *, item.track AS track,
        nullif(item.track.album.release_date, '0000') AS date_text,
        if(regexp_full_match(date_text, '\d{4}(-\d\d){0,2}') AND date_text >= '0001',
            try_cast(left(date_text || '-01-01', 10) AS DATE), NULL) AS release_date,
        if(regexp_full_match(item.added_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|\+00:00)?')
                AND item.added_at >= '0001',
            try_cast(left(item.added_at, 19) AS TIMESTAMP), NULL) AS song_added
    FROM (SELECT playlist_id, unnest(items) AS item FROM latest)
),
sound AS (
    SELECT playlist_id, track.duration_ms, track.popularity, year(release_date) AS release_year,
        track.album.artists[1].id AS artist_id, true AS is_track
    FROM parsed
    WHERE len(track.album.artists) > 0
        AND (date_text IS NULL OR release_date IS NOT NULL)
        AND (item.added_at IS NULL OR song_added IS NOT NULL)
),
leaders AS (
    SELECT playlist_id, artist_id AS top_artist_id, count(*) AS top_tracks
    FROM sound
    WHERE artist_id IS NOT NULL
    GROUP BY playlist_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT playlist_id, fetched_at, count(is_track) AS tracks, sum(duration_ms)::BIGINT AS total_duration_ms,
    avg(popularity) AS average_popularity, median(release_year) AS median_release_year,
    count(DISTINCT artist_id) AS artists, top_artist_id, top_tracks / count(is_track) AS top_artist_share
FROM latest LEFT JOIN sound USING (playlist_id) LEFT JOIN leaders USING (playlist_id)
GROUP BY playlist_id, fetched_at, top_artist_id, top_tracks
