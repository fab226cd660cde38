-- The catalog after each artist's latest upsert or delete.
WITH names AS (
    SELECT artist_id, min(artist_name) AS artist_name FROM artist_catalog WHERE artist_id IS NOT NULL GROUP BY ALL
), deciding AS (
    SELECT * FROM artist_changes WHERE artist_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT artist_id, artist_name, change_id AS last_change_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT artist_id, artist_name, NULL FROM names ANTI JOIN deciding USING (artist_id)
