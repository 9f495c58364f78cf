WITH counts AS (
    SELECT seller_id, month, count(order_id) AS orders, CAST(sum(CAST(late AS INTEGER)) AS BIGINT) AS late_orders
    FROM dated_orders GROUP BY ALL
)
SELECT seller_id,
       (SELECT seller_state FROM seller_states s WHERE s.seller_id = c.seller_id) AS seller_state,
       month, orders,
       (SELECT CAST(round(sum(amount), 2) AS DOUBLE) FROM dated_items i
        WHERE i.seller_id = c.seller_id AND i.month = c.month) AS revenue,
       late_orders, late_orders / nullif(orders, 0) AS late_rate,
       (SELECT sum(review_score) / count(review_score) FROM silver_reviews JOIN dated_orders o USING (order_id)
        WHERE o.seller_id = c.seller_id AND o.month = c.month) AS avg_review_score
FROM counts c
