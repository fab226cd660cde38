-- The clean counts after every distinct play has added 1 to its pair.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), played AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
)
SELECT user_id, artist_id, (coalesce(before, 0) + coalesce(added, 0))::BIGINT AS scrobbles, coalesce(added, 0) AS n_added,
    CASE WHEN before IS NULL THEN 'inserted' WHEN added IS NULL THEN 'unchanged' ELSE 'updated' END AS status
FROM (SELECT user_id, artist_id, sum(scrobbles) AS before FROM clean GROUP BY ALL)
FULL JOIN (SELECT user_id, artist_id, count(*) AS added FROM played GROUP BY ALL) USING (user_id, artist_id)
