-- The scorecard of the feed rows that had arrived by the end of March 2025.
WITH known AS (
    SELECT * FROM order_versions WHERE _ingested_at < '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY place) = 1
), master AS (
    SELECT * FROM feed_sellers WHERE arrived_at < '2025-04-01'
    QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY arrived_at DESC, seller_state) = 1
), counts AS (
    SELECT seller_id, month, count(order_id) AS orders, CAST(sum(CAST(late AS INTEGER)) AS BIGINT) AS late_orders
    FROM known GROUP BY ALL
), revenues AS (
    SELECT l.seller_id, month, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
    FROM typed_lines l JOIN master USING (seller_id) JOIN known USING (order_id)
    WHERE l._ingested_at < '2025-04-01' GROUP BY ALL
), scores AS (
    SELECT seller_id, month, sum(review_score) / count(review_score) AS avg_review_score
    FROM typed_reviews JOIN known USING (order_id) WHERE arrived_at < '2025-04-01' GROUP BY ALL
)
SELECT seller_id, seller_state, month, orders, revenue, late_orders,
       late_orders / nullif(orders, 0) AS late_rate, avg_review_score
FROM counts
LEFT JOIN revenues USING (seller_id, month) LEFT JOIN scores USING (seller_id, month)
LEFT JOIN master USING (seller_id)
