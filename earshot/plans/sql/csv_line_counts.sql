-- Lines, records and the state of the header for every delivered file.
WITH lines AS (
    SELECT 'scrobbles' AS source, 'user_id,artist_id,scrobbles' AS header, * FROM scrobble_lines
    UNION ALL
    SELECT 'artists', 'artist_id,artist_name', * FROM artist_lines
)
SELECT source, file_name, count(*) AS n_lines,
    count(*) FILTER (line_no <> 1 AND line_text <> '') AS n_records,
    bool_or(line_no = 1 AND line_text = header) AS header_ok,
    (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS source_lines
FROM lines GROUP BY source, file_name
