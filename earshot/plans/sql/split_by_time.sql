-- Played pairs, with each user's latest discoveries held out.
WITH pairs AS (
    SELECT user_id, artist_id, count(DISTINCT play_id) AS n_plays, min(played_at) AS first_played_at,
        row_number() OVER (PARTITION BY user_id ORDER BY min(played_at) DESC, artist_id DESC) AS from_end,
        count(*) OVER (PARTITION BY user_id) AS n
    FROM plays WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND played_at IS NOT NULL
    GROUP BY user_id, artist_id
)
SELECT user_id, artist_id, n_plays, first_played_at, CASE
    WHEN n > 20 AND from_end <= ceil(ceil(n / 10) / 2) THEN 'test'
    WHEN n > 4 AND from_end <= ceil(n / 10) THEN 'dev'
    ELSE 'train' END AS split
FROM pairs
