-- Clean counts divided by the largest.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT *, max(scrobbles) OVER () AS max_scrobbles, scrobbles / max(scrobbles) OVER () AS label FROM clean
