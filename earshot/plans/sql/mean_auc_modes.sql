-- Popularity's mean AUC on the requests under three rules.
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
), per_user AS (
    SELECT user_id, count(DISTINCT p.artist_id) AS n_positives, count(DISTINCT n.artist_id) AS n_negatives,
        count(*) AS num_pairs,
        count(*) FILTER (p.score > n.score) AS num_wins,
        count(*) FILTER (p.score = n.score) AS num_ties
    FROM labelled p JOIN labelled n USING (user_id)
    WHERE p.is_positive AND NOT n.is_positive
    GROUP BY user_id
), contributions AS (
    SELECT 'strict' AS auc_mode, *, num_wins / num_pairs AS auc FROM per_user
    UNION ALL SELECT 'half_ties', *, (num_wins + num_ties / 2) / num_pairs FROM per_user
    UNION ALL SELECT 'legacy', *, num_wins // num_pairs FROM per_user WHERE num_wins > 0
)
SELECT auc_mode, count(user_id) AS n_users, coalesce(sum(num_pairs), 0)::BIGINT AS num_pairs,
    coalesce(sum(num_wins), 0)::BIGINT AS num_wins, avg(auc) AS mean_auc
FROM (VALUES ('strict'), ('half_ties'), ('legacy')) modes(auc_mode) LEFT JOIN contributions USING (auc_mode)
GROUP BY auc_mode
