-- Artists by plays whose weight halves every seven days.
WITH weighed AS (
    SELECT artist_id, count(*) AS n_plays,
        sum(pow(0.5, ((SELECT epoch_us(max(received_at)) FROM plays) - epoch_us(played_at)) / 86400e6 / 7)) AS weight
    FROM (SELECT DISTINCT * FROM plays) WHERE artist_id IS NOT NULL AND played_at <= received_at
    GROUP BY artist_id
)
SELECT *, weight / nullif(sum(weight) OVER (), 0) AS score FROM weighed
