WITH weeks AS (
    SELECT song_id, date_trunc('week', src_ts)::DATE AS week_start,
        last(popularity ORDER BY src_ts, popularity) AS closing
    FROM staging_songs
    WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY ALL
),
moves AS (
    SELECT this.*, this.closing - earlier.closing AS change
    FROM weeks AS this
    JOIN weeks AS earlier ON this.song_id = earlier.song_id AND this.week_start = earlier.week_start + 7
    WHERE change <> 0
)
SELECT week_start, if(change > 0, 'up', 'down') AS direction,
    row_number() OVER (PARTITION BY week_start, change > 0 ORDER BY abs(change) DESC, song_id)::INT AS place,
    song_id, closing AS popularity, change AS popularity_change
FROM moves
QUALIFY place <= 10
