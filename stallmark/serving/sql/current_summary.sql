SELECT seller_id,
       first_value(seller_state) OVER (PARTITION BY seller_id, month ORDER BY loaded_at, row_id) AS seller_state,
       month, orders, revenue, late_orders, late_rate, avg_review_score
FROM serving_rows
WHERE seller_id IS NOT NULL AND month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id, month ORDER BY loaded_at DESC, row_id DESC) = 1
