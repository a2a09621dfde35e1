SELECT date_trunc('month', song_added)::TIMESTAMP AS month_added, count(*) AS songs_added
FROM fact_songs
GROUP BY ALL
