-- Each user's clean rows as sorted lists of at most 100.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY artist_id, scrobbles) + 99) // 100 AS page_no FROM clean
)
SELECT user_id, page_no,
    list({'artist_id': artist_id, 'scrobbles': scrobbles} ORDER BY artist_id, scrobbles) AS history
FROM paged GROUP BY user_id, page_no
