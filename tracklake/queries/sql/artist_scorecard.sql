WITH cards AS (
    SELECT artist_id, artist_name, count(fact.song_id) AS total_songs, count(DISTINCT album_id) AS albums,
        coalesce(sum(popularity), 0)::BIGINT AS total_popularity,
        coalesce(sum(dim_songs.duration_ms), 0)::BIGINT AS total_duration_ms
    FROM dim_artists LEFT JOIN fact_songs AS fact USING (artist_id) LEFT JOIN dim_songs USING (song_id)
    GROUP BY ALL
)
SELECT *, rank() OVER (ORDER BY total_popularity DESC) AS popularity_rank,
    total_popularity / nullif(sum(total_popularity) OVER (), 0) AS popularity_share
FROM cards
