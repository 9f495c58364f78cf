SELECT *, late_orders / nullif(orders, 0) AS late_share
FROM (
    SELECT seller_state, seller_id, CAST(sum(orders) AS BIGINT) AS orders,
           CAST(sum(late_orders) AS BIGINT) AS late_orders
    FROM gold_seller_month GROUP BY ALL
)
