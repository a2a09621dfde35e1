WITH lists AS (
    SELECT DISTINCT playlist_id, fetched_at, [item.track.id FOR item IN items] AS songs
    FROM playlist_snapshots
    WHERE items IS NOT NULL
),
steps AS (
    SELECT *, lag(songs) OVER (PARTITION BY playlist_id ORDER BY fetched_at) AS earlier FROM lists
),
compared AS (
    SELECT playlist_id, fetched_at, songs IS NOT DISTINCT FROM earlier AS unchanged,
        list_unique(songs || earlier) - list_unique(earlier) AS added,
        list_unique(songs || earlier) - list_unique(songs) AS removed
    FROM steps
    WHERE earlier IS NOT NULL
)
SELECT playlist_id, fetched_at::DATE AS fetch_day, count(*) AS fetches, count(*) FILTER (unchanged) AS idle_fetches,
    sum(added)::BIGINT AS songs_added, sum(removed)::BIGINT AS songs_removed
FROM compared
GROUP BY ALL
