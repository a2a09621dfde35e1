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
reached(start_id, artist_id) AS (
    SELECT artist_id, artist_id FROM links GROUP BY artist_id HAVING artist_id = min(other_id)
    UNION
    SELECT start_id, other_id FROM reached JOIN links USING (artist_id) WHERE start_id < other_id
)
SELECT artist_id, min(start_id) AS group_id, count(*) OVER (PARTITION BY min(start_id)) AS group_size, collaborators
FROM reached JOIN artists USING (artist_id)
GROUP BY artist_id, collaborators
