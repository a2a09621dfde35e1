WITH latest AS (
    FROM staging_songs
    QUALIFY row_number() OVER (
        PARTITION BY song_id, album_id, artist_id
        ORDER BY src_ts DESC, popularity DESC NULLS LAST, duration_ms DESC NULLS LAST
    ) = 1
)
SELECT song_id, album_id, artist_id, fact.popularity AS fact_popularity, fact.duration_ms AS fact_duration_ms,
    latest.popularity AS staged_popularity, latest.duration_ms AS staged_duration_ms, src_ts AS staged_ts,
    latest.popularity - fact.popularity AS popularity_change
FROM fact_songs AS fact JOIN latest USING (song_id, album_id, artist_id)
WHERE fact.popularity IS DISTINCT FROM latest.popularity OR fact.duration_ms IS DISTINCT FROM latest.duration_ms
