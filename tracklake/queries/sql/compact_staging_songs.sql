SELECT song_id, song_name, duration_ms, url, popularity, song_added, album_id, artist_id,
    min(src_ts) AS first_src_ts, max(src_ts) AS last_src_ts, count(DISTINCT src_file) AS file_count,
    count(*) AS row_count
FROM staging_songs
GROUP BY ALL
