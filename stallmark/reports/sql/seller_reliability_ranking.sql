SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank,
       CAST(rank() OVER (ORDER BY on_time_revenue DESC) AS INTEGER) AS on_time_rank,
       on_time_rank - revenue_rank AS places_lost
FROM (
    SELECT l.seller_id, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
           CAST(round(coalesce(sum(amount) FILTER (delivered_at <= estimated_delivery_at), 0), 2) AS DOUBLE)
               AS on_time_revenue
    FROM typed_lines l JOIN silver_orders USING (order_id)
    WHERE listed AND amount IS NOT NULL GROUP BY ALL
)
