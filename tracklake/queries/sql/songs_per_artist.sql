WITH by_id AS (SELECT artist_id, count(*) AS facts FROM fact_songs GROUP BY ALL)
SELECT artist_name, coalesce(sum(facts), 0)::BIGINT AS total_songs
FROM dim_artists LEFT JOIN by_id USING (artist_id)
GROUP BY ALL
