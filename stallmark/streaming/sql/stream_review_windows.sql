SELECT seller_id, window_start, count(*) AS reviews, avg(review_score) AS avg_review_score
FROM (
    SELECT seller_id, review_score, CAST(date_trunc('week', review_ts) AS DATE) - unnest([0, 7, 14, 21]) AS window_start
    FROM silver_reviews JOIN silver_orders USING (order_id)
    WHERE seller_id IS NOT NULL AND review_score IS NOT NULL AND review_ts IS NOT NULL
)
GROUP BY ALL
