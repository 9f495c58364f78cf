WITH repaired AS (
    SELECT seller_id,
           first_value(seller_state) OVER (PARTITION BY seller_id, month ORDER BY loaded_at, row_id) AS seller_state,
           month, orders, revenue, late_orders, late_rate, avg_review_score
    FROM serving_rows
    WHERE loaded_at < '2023-12-01' OR loaded_at >= '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY seller_id, month ORDER BY loaded_at DESC, row_id DESC) = 1
)
SELECT f.seller_id, r.seller_state, f.month, r.orders, r.revenue, r.late_orders, r.late_rate, r.avg_review_score,
       CASE WHEN r.month IS NULL THEN 'removed' WHEN r IS NOT DISTINCT FROM f THEN 'kept' ELSE 'changed' END AS action
FROM current_summary f LEFT JOIN repaired r ON f.seller_id = r.seller_id AND f.month = r.month
