-- How many of each day's plays fell on the top ten of the week before.
WITH daily AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS play_date, artist_id, count(DISTINCT play_id) AS n
    FROM plays WHERE artist_id IS NOT NULL GROUP BY ALL
), charts AS (
    SELECT today.play_date, artist_id, row_number() OVER (PARTITION BY today.play_date ORDER BY sum(n) DESC, artist_id) AS rank
    FROM (SELECT DISTINCT play_date FROM daily) today
    JOIN daily ON daily.play_date BETWEEN today.play_date - 7 AND today.play_date - 1
    GROUP BY today.play_date, artist_id QUALIFY rank <= 10
)
SELECT play_date, count(rank)::INT AS chart_size, sum(n)::BIGINT AS n_plays,
    coalesce(sum(n) FILTER (rank IS NOT NULL), 0)::BIGINT AS n_hits, n_hits / n_plays AS hit_share
FROM daily FULL JOIN charts USING (play_date, artist_id) GROUP BY play_date
