WITH listings AS (
    SELECT playlist_id, fetched_at, generate_subscripts(items, 1) AS place, unnest(items).track AS track
    FROM playlist_snapshots
),
newest AS (
    FROM listings
    WHERE track.id IS NOT NULL AND len(track.artists) > 0
    QUALIFY row_number() OVER (PARTITION BY track.id ORDER BY fetched_at DESC, playlist_id, place) = 1
),
credits AS (
    SELECT track, unnest(track.artists) AS credit, generate_subscripts(track.artists, 1)::INT AS credit_order
    FROM newest
)
SELECT track.id AS song_id, credit.id AS artist_id, credit_order, credit.name AS artist_name,
    coalesce(credit.id = track.album.artists[1].id, false) AS is_album_artist
FROM credits
WHERE credit.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track.id, credit.id ORDER BY credit_order) = 1
