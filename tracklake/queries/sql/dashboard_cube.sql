WITH dated AS (
    SELECT fact_songs.*, (floor(year(release_date) / 10) * 10)::INT AS decade, year(song_added)::INT AS added
    FROM fact_songs LEFT JOIN dim_albums USING (album_id)
),
levels AS (
    SELECT 'decade_year' AS grain, decade AS release_decade, added AS added_year, * FROM dated
    UNION ALL
    SELECT 'decade', decade, NULL, * FROM dated
    UNION ALL
    SELECT 'year', NULL, added, * FROM dated
    UNION ALL
    SELECT 'total', NULL, NULL, * FROM dated
)
SELECT grain, release_decade, added_year, count(*) AS facts, count(DISTINCT song_id) AS songs,
    count(DISTINCT artist_id) AS artists, avg(popularity) AS average_popularity,
    sum(duration_ms)::BIGINT AS total_duration_ms
FROM levels
GROUP BY ALL
