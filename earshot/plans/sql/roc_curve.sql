-- True and false positive rates at every popularity among the requested pairs.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), labelled AS (
    SELECT DISTINCT r.user_id, r.artist_id, coalesce(total, 0) AS score,
        EXISTS (FROM plays p WHERE p.user_id = r.user_id AND p.artist_id = r.artist_id) AS is_positive
    FROM score_requests r LEFT JOIN popularity USING (artist_id)
    WHERE r.user_id IS NOT NULL AND r.artist_id IS NOT NULL
), levels AS (
    SELECT score AS threshold, count(*) FILTER (is_positive) AS n_positives, count(*) FILTER (NOT is_positive) AS n_negatives
    FROM labelled GROUP BY score
)
SELECT *, sum(n_positives) OVER above / nullif(sum(n_positives) OVER (), 0) AS tpr,
    sum(n_negatives) OVER above / nullif(sum(n_negatives) OVER (), 0) AS fpr
FROM levels WINDOW above AS (ORDER BY threshold DESC)
