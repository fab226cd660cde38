-- Sizes, nulls, distinct values and ranges of the inputs' integer columns.
WITH profiled AS (
    SELECT 'user_scrobbles' AS table_name, 'user_id' AS column_name, list(user_id) AS cells,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM user_scrobbles)) AS n_distinct_rows
    FROM user_scrobbles
    UNION ALL
    SELECT 'user_scrobbles' AS table_name, 'artist_id' AS column_name, list(artist_id) AS cells,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM user_scrobbles)) AS n_distinct_rows
    FROM user_scrobbles
    UNION ALL
    SELECT 'user_scrobbles' AS table_name, 'scrobbles' AS column_name, list(scrobbles) AS cells,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM user_scrobbles)) AS n_distinct_rows
    FROM user_scrobbles
    UNION ALL
    SELECT 'artist_catalog' AS table_name, 'artist_id' AS column_name, list(artist_id) AS cells,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM artist_catalog)) AS n_distinct_rows
    FROM artist_catalog
)
SELECT table_name, column_name, coalesce(len(cells), 0) AS n_rows, n_distinct_rows,
    n_rows - coalesce(list_count(cells), 0) AS n_nulls,
    coalesce(len(list_distinct(cells)), 0) + least(n_nulls, 1) AS n_distinct, n_distinct = n_rows AS is_unique,
    list_min(cells) AS min_value, list_max(cells) AS max_value,
    coalesce(min_value >= -2147483648 AND max_value <= 2147483647, true) AS fits_int32
FROM profiled
