WITH events_seen AS (
    SELECT 'orders' AS feed, coalesce(delivered_at, order_purchase_ts) AS happened, _ingested_at AS arrived
    FROM order_versions
    UNION ALL
    SELECT 'order_items', order_purchase_ts, arrived_at FROM feed_order_items LEFT JOIN silver_orders USING (order_id)
    UNION ALL SELECT 'order_reviews', review_ts, arrived_at FROM typed_reviews
)
SELECT *, CASE WHEN lag_days IS NOT NULL THEN sum(row_count) OVER (PARTITION BY feed ORDER BY lag_days)
               / sum(row_count) OVER (PARTITION BY feed, lag_days IS NULL) END AS cumulative_share
FROM (
    SELECT feed, CAST(CAST(arrived AS DATE) - CAST(happened AS DATE) AS INTEGER) AS lag_days, count(*) AS row_count
    FROM events_seen GROUP BY ALL
)
