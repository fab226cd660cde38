-- Each user's ten most played artists outside their own.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, artist_id, score
    FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM clean GROUP BY user_id)
    JOIN (SELECT *, row_number() OVER (ORDER BY total DESC, artist_id) AS place FROM popularity) USING (place)
    ANTI JOIN clean USING (user_id, artist_id)
    QUALIFY rank <= 10
)
SELECT * FROM lists
