-- Each artist's ten nearest by the cosine of their audiences, from all pairs.
WITH links AS (
    SELECT DISTINCT user_id, artist_id FROM user_scrobbles
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size FROM links
), neighbors AS (
    SELECT a.artist_id,
        row_number() OVER (PARTITION BY a.artist_id ORDER BY count(*) * count(*) / b.size DESC, b.artist_id)::INT AS rank,
        b.artist_id AS neighbor_id, count(*) AS n_shared, count(*) / sqrt(a.size * b.size) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
    HAVING count(*) >= 3
    QUALIFY rank <= 10
)
SELECT * FROM neighbors
