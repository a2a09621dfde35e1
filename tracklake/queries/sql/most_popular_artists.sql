SELECT artist_name, sum(popularity)::BIGINT AS total_popularity
FROM fact_songs JOIN dim_artists USING (artist_id)
GROUP BY ALL
