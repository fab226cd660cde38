-- The number of clean rows, their largest count and their sum.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
)
SELECT count(*) AS n_rows, max(scrobbles) AS max_scrobbles, sum(scrobbles)::BIGINT AS total_scrobbles FROM clean
