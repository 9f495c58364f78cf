WITH sides AS (
    SELECT *, loaded_at < '2023-07-01' AS is_target FROM serving_rows
    QUALIFY seller_id IS NULL OR month IS NULL
         OR row_number() OVER (PARTITION BY is_target, seller_id, month ORDER BY loaded_at DESC, row_id DESC) = 1
), target AS (SELECT * FROM sides WHERE is_target), source AS (SELECT * FROM sides WHERE NOT is_target)
SELECT s.row_id, seller_id, CASE WHEN t.row_id IS NULL THEN s.seller_state ELSE t.seller_state END AS seller_state,
       month, s.orders, s.revenue, s.late_orders, s.late_rate, s.avg_review_score,
       CASE WHEN t.row_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM source s LEFT JOIN target t USING (seller_id, month)
UNION ALL
SELECT row_id, seller_id, seller_state, month, orders, revenue, late_orders, late_rate, avg_review_score, 'kept'
FROM target ANTI JOIN source USING (seller_id, month)
