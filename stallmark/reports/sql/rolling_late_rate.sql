WITH known AS (
    SELECT seller_id, CAST(date_trunc('month', month) AS DATE) AS month, orders, late_orders
    FROM current_summary WHERE orders IS NOT NULL AND late_orders IS NOT NULL
), calendar AS (
    SELECT seller_id, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM known GROUP BY seller_id
)
SELECT c.seller_id, c.month, count(*) FILTER (k.month = c.month) > 0 AS active,
       CAST(coalesce(sum(orders), 0) AS BIGINT) AS orders_3m,
       CAST(coalesce(sum(late_orders), 0) AS BIGINT) AS late_orders_3m,
       late_orders_3m / nullif(orders_3m, 0) AS late_rate_3m
FROM calendar c
LEFT JOIN known k ON k.seller_id = c.seller_id AND k.month BETWEEN c.month - INTERVAL 2 MONTH AND c.month
GROUP BY c.seller_id, c.month
