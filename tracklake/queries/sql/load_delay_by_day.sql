WITH staged(table_name, src_file, src_ts, loaded_at) AS (
    SELECT 'staging_albums', src_file, src_ts, loaded_at FROM staging_albums
    UNION ALL
    SELECT 'staging_artists', src_file, src_ts, loaded_at FROM staging_artists
    UNION ALL
    SELECT 'staging_songs', src_file, src_ts, loaded_at FROM staging_songs
),
files AS (
    SELECT table_name, src_ts, min(loaded_at) AS load_time, count(DISTINCT loaded_at) AS loads,
        (epoch_us(min(loaded_at)) - epoch_us(src_ts)) / 1e6 AS delay,
        min(min(loaded_at)) OVER (
            PARTITION BY table_name ORDER BY src_ts RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS first_later_load
    FROM staged
    GROUP BY table_name, src_file, src_ts
)
SELECT table_name, src_ts::DATE AS src_day, count(*) AS files, median(delay) AS median_delay_s,
    max(delay) AS max_delay_s, count(*) FILTER (first_later_load < load_time) AS overtaken_files,
    count(*) FILTER (loads > 1) AS reloaded_files
FROM files
GROUP BY ALL
