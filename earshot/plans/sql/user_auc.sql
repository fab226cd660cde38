-- Each user's discoveries against every catalog artist they never played, pair by pair.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), discoveries AS (
    SELECT DISTINCT user_id, artist_id
    FROM plays ANTI JOIN clean USING (user_id, artist_id)
    WHERE artist_id IS NOT NULL AND user_id IN (SELECT user_id FROM clean)
), own AS (
    SELECT user_id, artist_id FROM clean UNION SELECT user_id, artist_id FROM plays
), positives AS (
    SELECT user_id, artist_id, coalesce(total, 0) AS score FROM discoveries LEFT JOIN popularity USING (artist_id)
), negatives AS (
    SELECT user_id, coalesce(total, 0) AS score
    FROM (SELECT DISTINCT user_id FROM discoveries)
    CROSS JOIN (SELECT DISTINCT artist_id FROM artist_catalog WHERE artist_id IS NOT NULL)
    ANTI JOIN own USING (user_id, artist_id) LEFT JOIN popularity USING (artist_id)
)
SELECT user_id, count(DISTINCT artist_id) AS n_positives, count(*) // n_positives AS n_negatives,
    count(*) AS num_pairs, count(*) FILTER (p.score > n.score) AS num_wins,
    count(*) FILTER (p.score = n.score) AS num_ties, num_wins / num_pairs AS auc
FROM positives p JOIN negatives n USING (user_id) GROUP BY user_id
