-- Each id's number of smaller ids of its kind.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), ids AS (
    SELECT 'user' AS kind, user_id AS id FROM links
    UNION SELECT 'artist', artist_id FROM links
    UNION SELECT 'candidate', artist_id FROM artist_catalog WHERE artist_id IS NOT NULL
)
SELECT kind, id, row_number() OVER (PARTITION BY kind ORDER BY id) - 1 AS idx FROM ids
