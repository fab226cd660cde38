-- Popularity of the snapshot plus all distinct plays.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), played AS (
    SELECT DISTINCT * FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL
), totals AS (
    SELECT artist_id, sum(is_play)::BIGINT AS n_plays, sum(n)::BIGINT AS scrobbles
    FROM (SELECT artist_id, 0 AS is_play, scrobbles AS n FROM clean UNION ALL SELECT artist_id, 1, 1 FROM played)
    GROUP BY artist_id
)
SELECT *, scrobbles / sum(scrobbles) OVER () AS score FROM totals
