SELECT artist_id, src_ts::DATE AS src_day, count(*) AS observations, avg(popularity) AS average_popularity,
    max(popularity) AS max_popularity
FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM staging_songs WHERE artist_id IS NOT NULL)
GROUP BY ALL
