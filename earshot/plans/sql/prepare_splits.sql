-- Each user's rows in the exports, and how many of them each set gets.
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
), clean AS (
    SELECT DISTINCT try_cast(fields[1] AS BIGINT) AS user_id, try_cast(fields[2] AS BIGINT) AS artist_id,
        try_cast(fields[3] AS BIGINT) AS scrobbles
    FROM count_lines
    WHERE is_well_formed AND user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), users AS (
    SELECT user_id, count(*) AS n_rows, if(count(*) > 4, (count(*) + 9) // 10, 0) AS n_held,
        count(*) FILTER (NOT EXISTS (
            FROM catalog_lines WHERE is_well_formed AND try_cast(id AS BIGINT) = clean.artist_id)) AS n_unlisted
    FROM clean GROUP BY user_id
)
SELECT user_id, n_rows, n_rows - n_held AS n_train, if(n_rows > 20, n_held // 2, n_held) AS n_dev,
    n_held - n_dev AS n_test, n_unlisted
FROM users
