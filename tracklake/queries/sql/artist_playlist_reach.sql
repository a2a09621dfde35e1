WITH latest AS (
    SELECT playlist_id, items
    FROM playlist_snapshots
    WHERE items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY fetched_at DESC) = 1
),
credits AS (
    SELECT playlist_id, place, unnest(item.track.artists).id AS artist_id, item.track.artists[1].id AS lead_id
    FROM (SELECT playlist_id, unnest(items) AS item, generate_subscripts(items, 1)::INT AS place FROM latest)
)
SELECT artist_id, count(DISTINCT playlist_id) AS playlists, count(*) AS listings,
    count(*) FILTER (artist_id IS DISTINCT FROM lead_id) AS guest_listings, min(place) AS best_position
FROM (SELECT DISTINCT * FROM credits WHERE artist_id IS NOT NULL)
GROUP BY ALL
