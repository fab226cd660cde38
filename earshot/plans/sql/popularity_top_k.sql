-- The ten most played artists for every user.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), names AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM artist_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
), chart AS (
    SELECT row_number() OVER (ORDER BY total DESC, artist_id)::INT AS rank, artist_id, artist_name, score
    FROM popularity LEFT JOIN names USING (artist_id) QUALIFY rank <= 10
)
SELECT * FROM (SELECT DISTINCT user_id FROM clean), chart
