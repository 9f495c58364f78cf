SELECT seller_state, month, count(*) AS orders, count(*) FILTER (late) AS late_orders,
       late_orders / orders AS late_share
FROM (
    SELECT s.seller_state, o.month, o.late
    FROM dated_orders o
    LEFT JOIN (SELECT DISTINCT * FROM feed_sellers) s ON s.seller_id = o.seller_id AND s.arrived_at <= order_purchase_ts
    WHERE order_id IS NOT NULL AND month IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY s.arrived_at DESC, s.seller_state) = 1
)
GROUP BY seller_state, month
