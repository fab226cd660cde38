-- Each user's clean rows as sorted lists.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT user_id, count(*) AS n_rows,
    list({'artist_id': artist_id, 'scrobbles': scrobbles} ORDER BY artist_id, scrobbles) AS history,
    list(artist_id ORDER BY artist_id) AS artist_ids
FROM clean GROUP BY user_id
