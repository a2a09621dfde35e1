"""The nine standard reports as Spark SQL views over the published tables, for SQL users and tools.

They return the same rows as `plans.reports` and also pre-aggregate facts by id before joining a dimension.
"""

_ARTIST_TOTALS_SQL = """
    SELECT artist_id, count(*) AS songs, sum(popularity) AS popularity FROM analytics.fact_songs GROUP BY artist_id
"""
_TOTAL_DURATION_SQL = """
    SELECT {key}, sum(dim_songs.duration_ms) AS duration_ms
    FROM analytics.fact_songs JOIN analytics.dim_songs USING (song_id)
    GROUP BY {key}
"""

REPORT_VIEWS = {
    "top_songs_by_popularity": """
        SELECT song_name, popularity
        FROM analytics.fact_songs JOIN analytics.dim_songs USING (song_id)
        ORDER BY popularity DESC NULLS FIRST, song_name NULLS LAST
        LIMIT 10
    """,
    "average_song_duration": "SELECT avg(duration_ms) AS average_duration_ms FROM analytics.fact_songs",
    "songs_per_artist": f"""
        SELECT artist_name, coalesce(sum(songs), 0) AS total_songs
        FROM analytics.dim_artists LEFT JOIN ({_ARTIST_TOTALS_SQL}) USING (artist_id)
        GROUP BY ALL
        ORDER BY total_songs DESC, artist_name
    """,
    "album_popularity_distribution": """
        SELECT name, popularity
        FROM analytics.fact_songs JOIN analytics.dim_albums USING (album_id)
        ORDER BY popularity DESC NULLS FIRST, song_id
    """,
    "most_popular_artists": f"""
        SELECT artist_name, sum(popularity) AS total_popularity
        FROM ({_ARTIST_TOTALS_SQL}) JOIN analytics.dim_artists USING (artist_id)
        GROUP BY ALL
        ORDER BY total_popularity DESC NULLS FIRST, artist_name
    """,
    "popularity_by_release_year": """
        WITH by_album AS (
            SELECT album_id, sum(popularity) AS total, count(popularity) AS rated FROM analytics.fact_songs GROUP BY ALL
        )
        SELECT year(release_date) AS release_year, try_divide(sum(total), sum(rated)) AS average_popularity
        FROM by_album JOIN analytics.dim_albums USING (album_id)
        GROUP BY ALL
        ORDER BY release_year NULLS LAST
    """,
    "artists_by_total_duration": f"""
        SELECT artist_name, sum(duration_ms) AS total_duration_ms
        FROM ({_TOTAL_DURATION_SQL.format(key="artist_id")}) JOIN analytics.dim_artists USING (artist_id)
        GROUP BY ALL
        ORDER BY total_duration_ms DESC NULLS FIRST, artist_name
    """,
    "songs_added_by_month": """
        SELECT trunc(song_added::DATE, 'month')::TIMESTAMP_NTZ AS month_added, count(*) AS songs_added
        FROM analytics.fact_songs
        GROUP BY ALL
        ORDER BY month_added NULLS LAST
    """,
    "longest_album": f"""
        SELECT name AS album_name, sum(duration_ms) AS total_duration_ms
        FROM ({_TOTAL_DURATION_SQL.format(key="album_id")}) JOIN analytics.dim_albums USING (album_id)
        GROUP BY ALL
        ORDER BY total_duration_ms DESC NULLS FIRST, album_name NULLS LAST
        LIMIT 1
    """,
}
