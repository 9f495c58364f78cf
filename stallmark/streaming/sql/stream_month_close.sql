SELECT seller_id, month, count(*) AS orders, count(*) FILTER (late) AS late_orders, late_orders / orders AS late_rate
FROM (
    SELECT *, last_day(month) + 15 AS closes_at
    FROM order_versions
    WHERE order_id IS NOT NULL AND seller_id IS NOT NULL AND _ingested_at < closes_at
    QUALIFY place = min(place) OVER (PARTITION BY order_id, month)
)
WHERE closes_at <= (SELECT max(arrived_at) FROM feed_orders)
GROUP BY seller_id, month
