-- Requests per UTC hour by whether, and why not, a model can score them.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), classified AS (
    SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, CASE
        WHEN user_id IS NULL OR artist_id IS NULL THEN 'invalid'
        WHEN user_id NOT IN (SELECT user_id FROM links) THEN 'cold_user'
        WHEN artist_id NOT IN (SELECT artist_id FROM links) THEN 'cold_artist'
        ELSE 'scorable' END AS coverage
    FROM score_requests
)
SELECT hour_start, count(*) AS n_requests, count(*) FILTER (coverage = 'invalid') AS n_invalid,
    count(*) FILTER (coverage = 'cold_user') AS n_cold_user, count(*) FILTER (coverage = 'cold_artist') AS n_cold_artist,
    count(*) FILTER (coverage = 'scorable') AS n_scorable, (n_requests - n_scorable) / n_requests AS drop_share
FROM classified GROUP BY hour_start
