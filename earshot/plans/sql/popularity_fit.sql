-- Each artist's share of all clean scrobbles.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT artist_id, sum(clean.scrobbles)::BIGINT AS scrobbles, count(DISTINCT user_id) AS n_listeners,
    sum(clean.scrobbles) / sum(sum(clean.scrobbles)) OVER () AS score
FROM clean GROUP BY artist_id
