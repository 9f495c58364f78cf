SELECT month, count(*) AS sellers, CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue,
       count(*) FILTER (core) AS core_sellers,
       sum(late_orders) FILTER (known AND core) / nullif(sum(orders) FILTER (known AND core), 0) AS core_late_share,
       sum(late_orders) FILTER (known AND NOT core)
           / nullif(sum(orders) FILTER (known AND NOT core), 0) AS rest_late_share
FROM (
    SELECT *, orders + late_orders IS NOT NULL AS known,
           sum(revenue) OVER (PARTITION BY month ORDER BY revenue DESC, seller_id) - revenue
               < 0.8 * sum(revenue) OVER (PARTITION BY month) AS core
    FROM current_summary WHERE revenue > 0
)
GROUP BY month
