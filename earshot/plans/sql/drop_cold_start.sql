-- Requests whose user and artist were both trained on.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT request_id, user_id, artist_id FROM score_requests
WHERE user_id IN (SELECT user_id FROM links) AND artist_id IN (SELECT artist_id FROM links)
