-- Every request with its artist's share, or 0.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
)
SELECT request_id, user_id, artist_id, coalesce(score, 0) AS score
FROM score_requests LEFT JOIN popularity USING (artist_id)
