SELECT song_id, song_name, artist_id, src_ts, loaded_at AS announced_at, artist_name
FROM staging_songs ANTI JOIN dim_songs USING (song_id) LEFT JOIN dim_artists USING (artist_id)
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY song_id ORDER BY loaded_at, src_ts, artist_id NULLS LAST, song_name NULLS LAST
) = 1
