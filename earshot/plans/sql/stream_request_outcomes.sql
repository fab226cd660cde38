-- Each request's plays of the same pair in the next 24 hours.
SELECT request_id, r.user_id, r.artist_id, count(DISTINCT play_id) AS n_plays, min(played_at) AS first_played_at
FROM score_requests r
LEFT JOIN plays p ON p.user_id = r.user_id AND p.artist_id = r.artist_id
    AND played_at >= requested_at AND played_at < requested_at + INTERVAL 24 HOURS
WHERE r.user_id IS NOT NULL AND r.artist_id IS NOT NULL GROUP BY ALL
