WITH refreshes(refresh_round, loaded_before) AS (
    VALUES (0, '-infinity'::TIMESTAMP), (1, '2024-02-19 04:00:00'::TIMESTAMP), (2, 'infinity'::TIMESTAMP)
),
albums AS (
    SELECT refresh_round, album_id, release_date
    FROM (FROM staging_albums UNION ALL BY NAME FROM dim_albums)
    JOIN refreshes ON loaded_at IS NULL OR loaded_at < loaded_before
    QUALIFY row_number() OVER (
        PARTITION BY refresh_round, album_id
        ORDER BY src_ts DESC NULLS LAST, name DESC NULLS LAST, release_date DESC NULLS LAST
    ) = 1
),
artists AS (
    SELECT refresh_round, artist_id, artist_name
    FROM (FROM staging_artists UNION ALL BY NAME FROM dim_artists)
    JOIN refreshes ON loaded_at IS NULL OR loaded_at < loaded_before
    QUALIFY row_number() OVER (
        PARTITION BY refresh_round, artist_id ORDER BY src_ts DESC NULLS LAST, artist_name DESC NULLS LAST
    ) = 1
),
songs AS (
    SELECT refresh_round, song_id, duration_ms
    FROM (FROM staging_songs UNION ALL BY NAME FROM dim_songs)
    JOIN refreshes ON loaded_at IS NULL OR loaded_at < loaded_before
    QUALIFY row_number() OVER (
        PARTITION BY refresh_round, song_id
        ORDER BY src_ts DESC NULLS LAST, song_name DESC NULLS LAST, duration_ms DESC NULLS LAST
    ) = 1
),
facts AS (
    SELECT refresh_round, song_id, album_id, artist_id, popularity
    FROM (FROM staging_songs UNION ALL BY NAME FROM fact_songs)
    JOIN refreshes ON loaded_at IS NULL OR loaded_at < loaded_before
    WHERE song_id IS NOT NULL AND album_id IS NOT NULL AND artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY refresh_round, song_id, album_id, artist_id
        ORDER BY loaded_at >= '2024-02-19 04:00:00' NULLS FIRST, src_ts, popularity NULLS LAST
    ) = 1
)
SELECT refresh_round, 'most_popular_artists' AS report, artist_name AS label, sum(popularity)::DOUBLE AS value
FROM facts JOIN artists USING (refresh_round, artist_id)
GROUP BY ALL
UNION ALL
SELECT refresh_round, 'artists_by_total_duration', artist_name, sum(duration_ms)
FROM facts JOIN artists USING (refresh_round, artist_id) JOIN songs USING (refresh_round, song_id)
GROUP BY ALL
UNION ALL
SELECT refresh_round, 'popularity_by_release_year', year(release_date)::VARCHAR, avg(popularity)
FROM facts JOIN albums USING (refresh_round, album_id)
GROUP BY ALL
