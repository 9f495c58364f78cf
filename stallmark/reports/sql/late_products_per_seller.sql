SELECT seller_id,
       CAST(row_number() OVER (PARTITION BY seller_id ORDER BY late_orders DESC, orders, product_id) AS INTEGER)
           AS position,
       product_id, orders, late_orders, late_orders / orders AS late_share
FROM (
    SELECT i.seller_id, product_id, count(DISTINCT order_id) AS orders,
           count(DISTINCT order_id) FILTER (late) AS late_orders
    FROM silver_items i JOIN silver_orders USING (order_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
)
WHERE late_orders > 0
QUALIFY position <= 3
