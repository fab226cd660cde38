-- Requested pairs that the user has not played.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT user_id, artist_id, count(*) AS n_requests
FROM score_requests ANTI JOIN links USING (user_id, artist_id)
WHERE user_id IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL
