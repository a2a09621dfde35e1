WITH cells AS (
    UNPIVOT (
        SELECT 'staging_albums' AS table_name, src_ts, COLUMNS(* EXCLUDE (src_file, src_ts, loaded_at)) IS NULL
        FROM staging_albums
        UNION ALL BY NAME
        SELECT 'staging_artists' AS table_name, src_ts, COLUMNS(* EXCLUDE (src_file, src_ts, loaded_at)) IS NULL
        FROM staging_artists
        UNION ALL BY NAME
        SELECT 'staging_songs' AS table_name, src_ts, COLUMNS(* EXCLUDE (src_file, src_ts, loaded_at)) IS NULL
        FROM staging_songs
    )
    ON COLUMNS(* EXCLUDE (table_name, src_ts)) INTO NAME column_name VALUE is_null
),
days AS (
    SELECT table_name, column_name, src_ts::DATE AS src_day, count(*) AS row_count,
        count(*) FILTER (is_null) AS null_rows
    FROM cells
    GROUP BY ALL
)
SELECT *, null_rows / row_count AS null_share,
    sum(null_rows) OVER week_before / sum(row_count) OVER week_before AS usual_share,
    coalesce(null_rows > row_count * usual_share + 4 * sqrt(row_count * usual_share + 1), false) AS is_surge
FROM days
WINDOW week_before AS (
    PARTITION BY table_name, column_name
    ORDER BY src_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
