-- One row per user and artist, with the repeats behind it.
SELECT user_id, artist_id, sum(DISTINCT s.scrobbles)::BIGINT AS scrobbles, count(*) AS n_rows,
    count(DISTINCT s.scrobbles) AS n_counts
FROM user_scrobbles s WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND s.scrobbles > 0
GROUP BY user_id, artist_id
