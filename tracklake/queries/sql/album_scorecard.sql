SELECT album_id, name, total_tracks, count(DISTINCT song_id) AS songs,
    if(total_tracks > 0, count(DISTINCT song_id) / total_tracks, NULL) AS coverage,
    min(popularity) AS min_popularity, median(popularity) AS median_popularity, max(popularity) AS max_popularity
FROM dim_albums LEFT JOIN fact_songs USING (album_id)
GROUP BY album_id, name, total_tracks
