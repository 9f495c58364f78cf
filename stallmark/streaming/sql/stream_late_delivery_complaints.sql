SELECT order_id, delivered_at, review_id, review_ts, review_score,
       (epoch_us(review_ts) - epoch_us(delivered_at)) // 1000000 AS seconds_after
FROM (SELECT DISTINCT order_id, delivered_at FROM order_versions WHERE late)
JOIN (SELECT DISTINCT * FROM silver_reviews WHERE review_score IN (1, 2)) USING (order_id)
WHERE review_ts BETWEEN delivered_at AND delivered_at + INTERVAL 14 DAY
