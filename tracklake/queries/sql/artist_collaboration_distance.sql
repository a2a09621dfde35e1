WITH RECURSIVE lineups AS (
    SELECT DISTINCT [credit.id FOR credit IN item.track.artists IF credit.id IS NOT NULL] AS ids
    FROM (SELECT unnest(items) AS item FROM playlist_snapshots)
),
links AS (
    SELECT DISTINCT artist_id, unnest(ids) AS other_id FROM (SELECT unnest(ids) AS artist_id, ids FROM lineups)
),
artists AS (
    SELECT artist_id, count(*) FILTER (other_id <> artist_id) AS collaborators FROM links GROUP BY ALL
),
origin AS (
    SELECT artist_id FROM artists ORDER BY collaborators DESC, artist_id LIMIT 1
),
reached(artist_id, hops) USING KEY (artist_id) AS (
    SELECT artist_id, 0 FROM origin
    UNION ALL
    SELECT DISTINCT other_id, hops + 1
    FROM reached JOIN links USING (artist_id)
    WHERE other_id NOT IN (SELECT artist_id FROM recurring.reached)
)
SELECT artist_id, (SELECT artist_id FROM origin) AS origin_id, hops
FROM artists LEFT JOIN reached USING (artist_id)
