-- Each artist's ten heaviest listeners.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), pairs AS (
    SELECT artist_id, user_id, sum(scrobbles)::BIGINT AS scrobbles FROM clean GROUP BY ALL
)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY scrobbles DESC, user_id)::INT AS rank,
    user_id, scrobbles, scrobbles / sum(scrobbles) OVER (PARTITION BY artist_id) AS share
FROM pairs QUALIFY rank <= 10
