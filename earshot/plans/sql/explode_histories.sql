-- One row per entry of the imported histories.
WITH entries AS (
    SELECT import_id, generate_subscripts(history, 1)::INT AS entry_no, user_id, unnest(history) AS entry
    FROM imported_histories
)
SELECT import_id, entry_no, user_id, entry.artist_id AS artist_id, entry.scrobbles AS scrobbles FROM entries
