WITH calls AS (
    SELECT DISTINCT playlist_id, fetched_at, date_trunc('hour', fetched_at) AS hour, items IS NULL AS failed,
        total > len(items) AS cut_off
    FROM playlist_snapshots
),
totals AS (
    SELECT playlist_id, count(*) AS calls, count(*) FILTER (failed) AS failed_calls, min(hour) AS first_hour,
        max(hour) AS last_hour, count(*) FILTER (cut_off) AS cut_off_calls
    FROM calls
    GROUP BY ALL
),
missed AS (
    SELECT playlist_id, hour - to_hours(row_number() OVER (PARTITION BY playlist_id ORDER BY hour)) AS gap
    FROM (SELECT playlist_id, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM totals)
    ANTI JOIN (FROM calls WHERE NOT failed) USING (playlist_id, hour)
),
gaps AS (
    SELECT playlist_id, sum(hours)::BIGINT AS missed, max(hours) AS longest
    FROM (SELECT playlist_id, gap, count(*) AS hours FROM missed GROUP BY ALL)
    GROUP BY ALL
)
SELECT playlist_id, calls, failed_calls, first_hour, last_hour, coalesce(missed, 0) AS missed_hours,
    coalesce(longest, 0) AS longest_gap_hours, cut_off_calls
FROM totals LEFT JOIN gaps USING (playlist_id)
