SELECT year(release_date)::INT AS release_year, avg(popularity) AS average_popularity
FROM fact_songs JOIN dim_albums USING (album_id)
GROUP BY ALL
