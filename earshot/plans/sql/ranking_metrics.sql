-- Precision, recall, hit rate and NDCG of popularity's lists against later discoveries.
WITH clean AS (
    SELECT DISTINCT * FROM user_scrobbles WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND scrobbles > 0
), popularity AS (
    SELECT artist_id, sum(scrobbles)::BIGINT AS total, sum(scrobbles) / sum(sum(scrobbles)) OVER () AS score
    FROM clean GROUP BY artist_id
), lists AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank, artist_id, score
    FROM (SELECT user_id, unnest(range(1, count(*) + 11)) AS place FROM clean GROUP BY user_id)
    JOIN (SELECT *, row_number() OVER (ORDER BY total DESC, artist_id) AS place FROM popularity) USING (place)
    ANTI JOIN clean USING (user_id, artist_id)
    QUALIFY rank <= 10
), discoveries AS (
    SELECT DISTINCT user_id, artist_id
    FROM plays ANTI JOIN clean USING (user_id, artist_id)
    WHERE artist_id IS NOT NULL AND user_id IN (SELECT user_id FROM clean)
), cutoffs AS (
    SELECT range::INT AS k FROM range(1, 11)
), per_user AS (
    SELECT k, user_id, count(*) AS n_positives, count(*) FILTER (rank <= k) AS hits,
        coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
    FROM discoveries LEFT JOIN lists USING (user_id, artist_id), cutoffs GROUP BY ALL
)
SELECT k, count(user_id) AS n_users, avg(hits / k) AS mean_precision, avg(hits / n_positives) AS mean_recall,
    avg((hits > 0)::INT) AS hit_rate,
    avg(gain / list_sum(list_transform(range(1, least(k, n_positives) + 1), lambda r: 1 / log2(r + 1)))) AS mean_ndcg
FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
