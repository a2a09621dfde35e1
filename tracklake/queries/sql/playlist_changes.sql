WITH snapshots AS (
    SELECT playlist_id, fetched_at, items, row_number() OVER in_order AS number,
        lag(fetched_at) OVER in_order AS previous_fetched_at
    FROM (SELECT DISTINCT ON (playlist_id, fetched_at) * FROM playlist_snapshots WHERE items IS NOT NULL)
    WINDOW in_order AS (PARTITION BY playlist_id ORDER BY fetched_at)
),
places AS (
    SELECT playlist_id, number, item.track.id AS song_id, min(place)::INT AS place
    FROM (SELECT playlist_id, number, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM snapshots)
    WHERE item.track.id IS NOT NULL
    GROUP BY ALL
)
SELECT playlist_id, fetched_at, previous_fetched_at, song_id, before.place AS old_position, after.place AS new_position,
    CASE WHEN before.place IS NULL THEN 'added' WHEN after.place IS NULL THEN 'removed' ELSE 'moved' END AS change_type
FROM (SELECT * REPLACE (number + 1 AS number) FROM places) AS before
FULL JOIN places AS after USING (playlist_id, number, song_id)
JOIN snapshots USING (playlist_id, number)
WHERE number > 1 AND before.place IS DISTINCT FROM after.place
