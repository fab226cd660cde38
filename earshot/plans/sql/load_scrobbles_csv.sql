-- The well-formed lines of the play-count files, typed.
WITH count_lines AS (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: trim(f, '"')) AS fields,
        regexp_full_match(line_text || ',', '(("([+-]?[0-9]+)?"|([+-]?[0-9]+)?),){3}')
            AND len(list_filter(fields, lambda f: f <> '' AND try_cast(f AS BIGINT) IS NULL)) = 0 AS is_well_formed
    FROM scrobble_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, try_cast(fields[1] AS BIGINT) AS user_id, try_cast(fields[2] AS BIGINT) AS artist_id,
    try_cast(fields[3] AS BIGINT) AS scrobbles
FROM count_lines WHERE is_well_formed
