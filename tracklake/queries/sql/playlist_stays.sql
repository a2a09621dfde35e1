WITH snapshots AS (
    SELECT playlist_id, fetched_at, items, row_number() OVER in_order AS number,
        lead(fetched_at) OVER in_order IS NULL AS is_last
    FROM (SELECT DISTINCT ON (playlist_id, fetched_at) * FROM playlist_snapshots WHERE items IS NOT NULL)
    WINDOW in_order AS (PARTITION BY playlist_id ORDER BY fetched_at)
),
places AS (
    SELECT playlist_id, number, item.track.id AS song_id, min(place)::INT AS place
    FROM (SELECT playlist_id, number, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM snapshots)
    WHERE item.track.id IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY playlist_id, song_id ORDER BY number) AS run FROM places
)
SELECT playlist_id, song_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS snapshots,
    min(place) AS best_position, bool_or(is_last) AS ongoing
FROM runs JOIN snapshots USING (playlist_id, number)
GROUP BY playlist_id, song_id, run
