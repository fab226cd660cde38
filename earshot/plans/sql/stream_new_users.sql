-- Users outside the snapshot, and when each had played five artists.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), played AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
), firsts AS (
    SELECT user_id, min(received_at) AS first_at, count(*) AS n
    FROM played ANTI JOIN links USING (user_id) GROUP BY user_id, artist_id
)
SELECT user_id, min(first_at) AS first_seen_at, sum(n)::BIGINT AS n_plays, count(*) AS n_artists,
    list(first_at ORDER BY first_at)[5] AS ready_at
FROM firsts GROUP BY user_id
