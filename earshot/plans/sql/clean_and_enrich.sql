-- Distinct counts with the names of the distinct catalog rows.
SELECT s.*, artist_name, c.artist_id IS NOT NULL AS is_listed
FROM (SELECT DISTINCT * FROM user_scrobbles) s
LEFT JOIN (SELECT DISTINCT * FROM artist_catalog) c ON s.artist_id = c.artist_id
