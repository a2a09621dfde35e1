WITH observations AS (
    SELECT artist_id, src_ts, artist_name, external_url
    FROM staging_artists
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id, src_ts ORDER BY artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *
    FROM observations
    WINDOW in_order AS (PARTITION BY artist_id ORDER BY src_ts)
    QUALIFY row_number() OVER in_order = 1
        OR artist_name IS DISTINCT FROM lag(artist_name) OVER in_order
        OR external_url IS DISTINCT FROM lag(external_url) OVER in_order
)
SELECT artist_id, (row_number() OVER in_order)::INT AS version_number, artist_name, external_url,
    src_ts AS valid_from, lead(src_ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY artist_id ORDER BY src_ts)
