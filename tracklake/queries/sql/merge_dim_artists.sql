WITH latest_artists AS (
    SELECT artist_id, artist_name, external_url
    FROM staging_artists
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY src_ts DESC,
            artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
)
SELECT * FROM latest_artists
UNION ALL
SELECT * FROM dim_artists ANTI JOIN latest_artists USING (artist_id)
