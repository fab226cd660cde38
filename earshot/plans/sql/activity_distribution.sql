-- Users and artists by their number of partners, with cumulative shares.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), members AS (
    SELECT 'user' AS kind, count(DISTINCT artist_id) AS degree, sum(scrobbles) AS total FROM clean GROUP BY user_id
    UNION ALL
    SELECT 'artist', count(DISTINCT user_id), sum(scrobbles) FROM clean GROUP BY artist_id
)
SELECT kind, degree, count(*) AS n_ids, sum(total)::BIGINT AS scrobbles,
    sum(count(*)) OVER up_to / sum(count(*)) OVER whole AS id_share_up_to,
    sum(sum(total)) OVER up_to / sum(sum(total)) OVER whole AS scrobble_share_up_to
FROM members GROUP BY kind, degree
WINDOW whole AS (PARTITION BY kind), up_to AS (PARTITION BY kind ORDER BY degree)
