WITH runs AS (
    SELECT song_id, src_ts, max(popularity) AS peak,
        src_ts > lag(src_ts) OVER (PARTITION BY song_id ORDER BY src_ts) + INTERVAL 26 HOURS AS after_pause
    FROM staging_songs
    WHERE song_id IS NOT NULL
    GROUP BY song_id, src_ts
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY song_id ORDER BY src_ts) AS pauses FROM runs
)
SELECT song_id, min(src_ts) AS first_seen, max(src_ts) AS last_seen, count(*) AS runs, max(peak) AS peak_popularity
FROM numbered
GROUP BY song_id, pauses
