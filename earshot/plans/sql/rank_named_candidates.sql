-- Each user's ten most popular requested artists as one named list.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), names AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM artist_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, count(*) AS n_candidates,
    list({'artist_id': artist_id, 'artist_name': artist_name, 'score': coalesce(score, 0)}
        ORDER BY coalesce(total, 0) DESC, artist_id)[:10] AS ranked
FROM (SELECT DISTINCT user_id, artist_id FROM score_requests WHERE user_id IS NOT NULL)
JOIN names USING (artist_id) LEFT JOIN popularity USING (artist_id)
GROUP BY user_id
