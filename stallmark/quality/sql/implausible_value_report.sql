WITH checks (table_name, rule, order_id, broken) AS (
    SELECT 'silver_orders', 'delivered_before_purchase', order_id, delivered_at < order_purchase_ts FROM silver_orders
    UNION ALL
    SELECT 'silver_orders', 'promised_before_purchase', order_id, estimated_delivery_at < order_purchase_ts
    FROM silver_orders
    UNION ALL
    SELECT 'silver_orders', 'delivered_without_time', order_id,
           CASE WHEN order_status = 'delivered' THEN delivered_at IS NULL END
    FROM silver_orders
    UNION ALL SELECT 'silver_items', 'no_units', order_id, quantity = 0 FROM silver_items
    UNION ALL SELECT 'silver_items', 'price_not_positive', order_id, unit_price <= 0 FROM silver_items
    UNION ALL SELECT 'silver_items', 'negative_freight', order_id, freight_value < 0 FROM silver_items
    UNION ALL SELECT 'silver_reviews', 'score_off_scale', order_id, review_score NOT BETWEEN 1 AND 5 FROM silver_reviews
    UNION ALL
    SELECT 'silver_reviews', 'reviewed_before_purchase', order_id, review_ts < order_purchase_ts
    FROM silver_reviews LEFT JOIN silver_orders USING (order_id)
)
SELECT table_name, rule, count(broken) AS checked_rows, count(*) FILTER (broken) AS broken_rows,
       min(order_id) FILTER (broken) AS example_order_id
FROM checks
GROUP BY ALL
