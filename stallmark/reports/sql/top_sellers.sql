SELECT *, lag(rank_now) OVER (PARTITION BY seller_id ORDER BY month) AS rank_prev,
       rank_prev - rank_now AS places_gained
FROM (
    SELECT month, seller_id, revenue,
           CAST(rank() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank_now
    FROM gold_seller_month
    WHERE seller_id IS NOT NULL AND month IS NOT NULL
)
QUALIFY rank_now <= 10
