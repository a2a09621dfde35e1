WITH additions AS (
    SELECT DISTINCT song_id, song_added::DATE AS added_day FROM staging_songs
),
closings AS (
    SELECT song_id, src_ts::DATE AS day, popularity
    FROM staging_songs
    WHERE popularity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id, day ORDER BY src_ts DESC, popularity DESC) = 1
),
weeks AS (
    SELECT song_id, added_day,
        count(*) FILTER (day < added_day) AS days_before,
        count(*) FILTER (day > added_day) AS days_after,
        avg(popularity) FILTER (day < added_day) AS popularity_before,
        avg(popularity) FILTER (day > added_day) AS popularity_after
    FROM additions JOIN closings USING (song_id)
    WHERE abs(day - added_day) <= 7
    GROUP BY ALL
)
SELECT *, popularity_after / nullif(popularity_before, 0) AS lift
FROM weeks
WHERE days_before > 0 AND days_after > 0
