-- Every problem that an artist poses for attaching names.
WITH artists AS (
    SELECT artist_id,
        (SELECT count(*) FROM user_scrobbles s WHERE s.artist_id = a.artist_id) AS n_count_rows,
        (SELECT count(*) FROM artist_catalog c WHERE c.artist_id = a.artist_id) AS n_catalog_rows,
        (SELECT count(DISTINCT nullif(artist_name, '')) FROM artist_catalog c WHERE c.artist_id = a.artist_id) AS n_names,
        EXISTS (FROM artist_catalog c JOIN artist_catalog other USING (artist_name)
            WHERE c.artist_id = a.artist_id AND other.artist_id <> c.artist_id AND artist_name <> '') AS shares_name
    FROM (SELECT artist_id FROM user_scrobbles UNION SELECT artist_id FROM artist_catalog) a
    WHERE artist_id IS NOT NULL
)
SELECT artist_id, problem, n_count_rows, n_catalog_rows
FROM artists, LATERAL (VALUES
    ('unlisted', n_catalog_rows = 0), ('unplayed', n_count_rows = 0), ('repeated_id', n_catalog_rows > 1),
    ('several_names', n_names > 1), ('no_name', n_catalog_rows > 0 AND n_names = 0), ('shared_name', shares_name)
) problems(problem, applies)
WHERE applies
