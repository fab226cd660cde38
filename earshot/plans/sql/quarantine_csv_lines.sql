-- The lines that training cannot use, with the first reason that applies.
WITH count_lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, '"')) AS fields,
        regexp_full_match(line_text || ',', '(("([+-]?[0-9]+)?"|([+-]?[0-9]+)?),){3}')
            AND len(list_filter(fields, lambda f: f <> '' AND try_cast(f AS BIGINT) IS NULL)) = 0 AS is_well_formed
    FROM scrobble_lines WHERE line_no <> 1 AND line_text <> ''
), catalog_lines AS (
    SELECT *, trim(split_part(line_text, ',', 1), '"') AS id, line_text[strpos(line_text, ',') + 1:] AS name,
        regexp_full_match(line_text, '("([+-]?[0-9]+)?"|([+-]?[0-9]+)?),("([^"]|"")*"|([^",][^,]*)?)')
            AND (id = '' OR try_cast(id AS BIGINT) IS NOT NULL) AS is_well_formed
    FROM artist_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT 'scrobbles' AS source, file_name, line_no, line_text, CASE
    WHEN line_text = 'user_id,artist_id,scrobbles' THEN 'repeated_header'
    WHEN NOT is_well_formed THEN 'malformed'
    WHEN fields[1] = '' OR fields[2] = '' THEN 'missing_id'
    WHEN coalesce(try_cast(fields[3] AS BIGINT), 0) <= 0 THEN 'bad_count' END AS reason
FROM count_lines WHERE reason IS NOT NULL
UNION ALL
SELECT 'artists', file_name, line_no, line_text, CASE
    WHEN line_text = 'artist_id,artist_name' THEN 'repeated_header'
    WHEN NOT is_well_formed THEN 'malformed'
    WHEN id = '' THEN 'missing_id' END AS reason
FROM catalog_lines WHERE reason IS NOT NULL
