WITH observed AS (
    SELECT song_id, src_ts, song_name, duration_ms, url
    FROM staging_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, src_ts
        ORDER BY song_name DESC NULLS LAST, duration_ms DESC NULLS LAST, url DESC NULLS LAST
    ) = 1
),
versions AS (
    FROM observed
    WINDOW song AS (PARTITION BY song_id ORDER BY src_ts)
    QUALIFY lag(src_ts) OVER song IS NULL
        OR song_name IS DISTINCT FROM lag(song_name) OVER song
        OR duration_ms IS DISTINCT FROM lag(duration_ms) OVER song
        OR url IS DISTINCT FROM lag(url) OVER song
)
SELECT song_id, (row_number() OVER in_order)::INT AS version_number, song_name, duration_ms, url,
    src_ts AS valid_from, lead(src_ts) OVER in_order AS valid_to, lead(src_ts) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY song_id ORDER BY src_ts)
