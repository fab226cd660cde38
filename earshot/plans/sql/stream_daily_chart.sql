-- Each day's ten most played artists, from the plays received within 48 hours.
WITH names AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM artist_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
), daily AS (
    SELECT (played_at AT TIME ZONE 'UTC')::DATE AS play_date, artist_id,
        count(DISTINCT play_id) AS n_plays, count(DISTINCT user_id) AS n_listeners
    FROM plays WHERE artist_id IS NOT NULL AND epoch_us(received_at) - epoch_us(played_at) BETWEEN 0 AND 48 * 3600e6
    GROUP BY ALL
)
SELECT play_date, row_number() OVER (PARTITION BY play_date ORDER BY n_plays DESC, artist_id)::INT AS rank,
    artist_id, artist_name, n_plays, n_listeners
FROM daily LEFT JOIN names USING (artist_id) QUALIFY rank <= 10
