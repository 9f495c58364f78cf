SELECT ['state_month', 'state', 'month', 'total'][grouping(seller_state, month) + 1] AS level, seller_state, month,
       count(DISTINCT seller_id) AS sellers, CAST(sum(orders) AS BIGINT) AS orders,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue, CAST(sum(late_orders) AS BIGINT) AS late_orders,
       sum(late_orders) / nullif(sum(orders), 0) AS late_share
FROM current_summary
GROUP BY CUBE (seller_state, month)
