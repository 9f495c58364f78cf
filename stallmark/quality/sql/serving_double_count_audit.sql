SELECT month, count(*) AS stored_rows, count(DISTINCT seller_id) AS sellers,
       count(*) FILTER (age = 2) AS repeated_sellers, CAST(sum(orders) AS BIGINT) AS stored_orders,
       CAST(sum(orders) FILTER (age = 1) AS BIGINT) AS current_orders,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS stored_revenue,
       CAST(sum(revenue) FILTER (age = 1) AS DECIMAL(22, 2)) AS current_revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, month ORDER BY loaded_at DESC, row_id DESC) AS age
    FROM serving_rows WHERE seller_id IS NOT NULL AND month IS NOT NULL
)
GROUP BY month
