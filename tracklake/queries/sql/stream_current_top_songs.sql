WITH newest AS (
    SELECT song_id, song_name, popularity, src_ts
    FROM staging_songs
    WHERE song_id IS NOT NULL AND popularity IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id ORDER BY src_ts DESC, popularity DESC, song_name DESC NULLS LAST
    ) = 1
)
SELECT row_number() OVER (ORDER BY popularity DESC, song_id)::INT AS place, *
FROM newest
QUALIFY place <= 10
