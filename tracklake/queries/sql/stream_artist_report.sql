WITH latest_artists AS (
    SELECT artist_id, artist_name, external_url
    FROM staging_artists
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY artist_id
        ORDER BY src_ts DESC,
            artist_name DESC NULLS LAST, external_url DESC NULLS LAST
    ) = 1
),
artists AS (
    SELECT * FROM latest_artists
    UNION ALL
    SELECT * FROM dim_artists ANTI JOIN latest_artists USING (artist_id)
),
first_seen AS (
    SELECT song_id, album_id, artist_id, popularity, duration_ms, song_added
    FROM staging_songs
    WHERE song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id, album_id, artist_id
        ORDER BY loaded_at, src_ts, popularity NULLS LAST, duration_ms NULLS LAST, song_added NULLS LAST
    ) = 1
),
facts AS (
    SELECT * FROM fact_songs
    UNION ALL
    SELECT * FROM first_seen ANTI JOIN fact_songs USING (song_id, album_id, artist_id)
)
SELECT artist_name, count(*) AS total_songs, sum(popularity)::BIGINT AS total_popularity
FROM facts JOIN artists USING (artist_id)
GROUP BY ALL
