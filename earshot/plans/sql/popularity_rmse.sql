-- Popularity's error against normalized later play counts, with and without cold pairs.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), played AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
), later AS (
    SELECT user_id, artist_id, count(*) AS n FROM played GROUP BY ALL
), errors AS (
    SELECT coalesce(score, 0) - n / max(n) OVER () AS difference,
        score IS NOT NULL AND user_id IN (SELECT user_id FROM clean) AS is_warm
    FROM later LEFT JOIN popularity USING (artist_id)
)
SELECT 'keep' AS cold_policy, count(*) AS n_pairs, (SELECT max(n) FROM later) AS max_count,
    sqrt(avg(difference * difference)) AS rmse
FROM errors
UNION ALL
SELECT 'drop', count(*), (SELECT max(n) FROM later), sqrt(avg(difference * difference)) FROM errors WHERE is_warm
