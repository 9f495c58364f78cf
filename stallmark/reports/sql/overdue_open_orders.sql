SELECT seller_id, month, count(*) AS orders, count(*) FILTER (late) AS late_orders,
       count(*) FILTER (delivered_at IS NULL) AS open_orders,
       count(*) FILTER (delivered_at IS NULL AND estimated_delivery_at < (SELECT max(arrived_at) FROM feed_orders))
           AS overdue_orders,
       (late_orders + overdue_orders) / orders AS late_or_overdue_rate
FROM dated_orders
WHERE order_id IS NOT NULL AND seller_id IS NOT NULL AND month IS NOT NULL
GROUP BY seller_id, month
