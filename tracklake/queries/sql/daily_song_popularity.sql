WITH days AS (
    SELECT song_id, src_ts::DATE AS src_day, last(popularity ORDER BY src_ts, popularity) AS closing_popularity,
        min(popularity) AS min_popularity, max(popularity) AS max_popularity, count(DISTINCT src_ts) AS runs
    FROM staging_songs
    WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg(closing_popularity) OVER (
        PARTITION BY song_id ORDER BY src_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW
    ) AS average_7d
FROM days
