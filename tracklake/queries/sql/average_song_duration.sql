SELECT sum(duration_ms) / count(duration_ms) AS average_duration_ms
FROM fact_songs
