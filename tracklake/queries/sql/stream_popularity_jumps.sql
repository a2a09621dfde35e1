WITH readings AS (
    SELECT song_id, src_ts, max(popularity) AS popularity
    FROM staging_songs
    WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
)
SELECT *, lag(src_ts) OVER song AS previous_ts, lag(popularity) OVER song AS previous_popularity,
    popularity - lag(popularity) OVER song AS popularity_change
FROM readings
WINDOW song AS (PARTITION BY song_id ORDER BY src_ts)
QUALIFY abs(popularity_change) >= 10
