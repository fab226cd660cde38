-- The narrowest type of each column in each play-count file.
WITH fields AS (
    SELECT file_name, column_name, CASE WHEN line_no <> 1 AND len(string_split(line_text, ',')) = 3
        THEN nullif(regexp_replace(split_part(line_text, ',', place), '^"(.*)"$', '\1'), '') END AS value
    FROM scrobble_lines, (VALUES (1, 'user_id'), (2, 'artist_id'), (3, 'scrobbles')) c(place, column_name)
)
SELECT file_name, column_name, count(value) AS n_values, CASE
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS INT)) = count(value) THEN 'int'
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+')) AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'double'
    ELSE 'string' END AS inferred_type
FROM fields GROUP BY file_name, column_name
