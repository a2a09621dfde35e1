WITH held AS (
    SELECT DISTINCT playlist_id, item.track.id AS song_id
    FROM (SELECT playlist_id, unnest(items) AS item FROM playlist_snapshots)
    WHERE item.track.id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS playlists FROM held
)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS shared_playlists,
    count(*) / (a.playlists + b.playlists - count(*)) AS jaccard
FROM sized AS a JOIN sized AS b ON a.playlist_id = b.playlist_id AND a.song_id < b.song_id
GROUP BY a.song_id, b.song_id, a.playlists, b.playlists
HAVING count(*) >= 2
