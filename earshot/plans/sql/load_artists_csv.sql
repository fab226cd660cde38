-- The well-formed lines of the catalog files, typed.
WITH catalog_lines AS (
    SELECT *, trim(split_part(line_text, ',', 1), '"') AS id, line_text[strpos(line_text, ',') + 1:] AS name,
        regexp_full_match(line_text, '("([+-]?[0-9]+)?"|([+-]?[0-9]+)?),("([^"]|"")*"|([^",][^,]*)?)')
            AND (id = '' OR try_cast(id AS BIGINT) IS NOT NULL) AS is_well_formed
    FROM artist_lines WHERE line_no <> 1 AND line_text <> ''
)
SELECT file_name, try_cast(id AS BIGINT) AS artist_id,
    nullif(if(name LIKE '"%', replace(name[2:-2], '""', '"'), name), '') AS artist_name
FROM catalog_lines WHERE is_well_formed
