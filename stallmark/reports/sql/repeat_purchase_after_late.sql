WITH placed AS (
    SELECT * FROM dated_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND month IS NOT NULL
), firsts AS (
    SELECT month, late,
           EXISTS (SELECT 1 FROM placed p WHERE p.customer_id = f.customer_id
                   AND p.order_purchase_ts > f.order_purchase_ts
                   AND p.order_purchase_ts <= f.order_purchase_ts + INTERVAL 90 DAY) AS came_back
    FROM placed f
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_purchase_ts, order_id) = 1
)
SELECT month AS cohort_month, late AS first_late, count(*) AS customers, count(*) FILTER (came_back) AS returned,
       returned / customers AS return_rate
FROM firsts
GROUP BY month, late
