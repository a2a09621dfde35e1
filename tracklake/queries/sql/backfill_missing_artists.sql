WITH missing AS (
    SELECT artist_id, count(*) AS fact_rows FROM fact_songs ANTI JOIN dim_artists USING (artist_id) GROUP BY ALL
),
credits AS (
    SELECT fetched_at, unnest(item.track.album.artists) AS credit
    FROM (SELECT fetched_at, unnest(items) AS item FROM playlist_snapshots)
),
sources AS (
    SELECT artist_id, artist_name, external_url, 'staging' AS found_in, 1 AS preference, src_ts AS seen_at
    FROM staging_artists
    UNION ALL
    SELECT credit.id, credit.name, credit.href, 'album_credit', 2, fetched_at FROM credits
    UNION ALL
    SELECT artist_id, NULL, NULL, 'placeholder', 3, NULL FROM missing
)
SELECT artist_id, artist_name, external_url, found_in, fact_rows
FROM missing JOIN sources USING (artist_id)
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY preference, seen_at DESC, artist_name DESC NULLS LAST, external_url DESC NULLS LAST
) = 1
