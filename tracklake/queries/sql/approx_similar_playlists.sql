WITH held AS (
    SELECT DISTINCT playlist_id, item.track.id AS song_id
    FROM (SELECT playlist_id, unnest(items) AS item FROM playlist_snapshots)
    WHERE item.track.id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY playlist_id) AS songs FROM held
)
SELECT a.playlist_id AS playlist_a, b.playlist_id AS playlist_b, count(*) AS shared_songs,
    count(*) / (a.songs + b.songs - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.song_id = b.song_id AND a.playlist_id < b.playlist_id
GROUP BY a.playlist_id, b.playlist_id, a.songs, b.songs
HAVING 3 * count(*) >= a.songs + b.songs
