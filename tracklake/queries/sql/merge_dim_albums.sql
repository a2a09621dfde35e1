WITH latest_albums AS (
    SELECT album_id, name, release_date, total_tracks, url
    FROM staging_albums
    WHERE album_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY album_id
        ORDER BY src_ts DESC,
            name DESC NULLS LAST, release_date DESC NULLS LAST, total_tracks DESC NULLS LAST,
            url DESC NULLS LAST
    ) = 1
)
SELECT * FROM latest_albums
UNION ALL
SELECT * FROM dim_albums ANTI JOIN latest_albums USING (album_id)
