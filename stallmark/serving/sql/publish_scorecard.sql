WITH exports AS (
    SELECT 1 AS export, * FROM scorecard_before_april UNION ALL SELECT 2, * FROM gold_seller_month
)
SELECT seller_id,
       first_value(nullif(nullif(seller_state, ''), 'NULL'))
           OVER (PARTITION BY seller_id, month ORDER BY export) AS seller_state,
       month, orders, CAST(revenue AS DECIMAL(12, 2)) AS revenue, late_orders, late_rate, avg_review_score
FROM exports
WHERE seller_id NOT IN ('', 'NULL') AND month IS NOT NULL
  AND export NOT IN (SELECT export FROM exports WHERE abs(revenue) >= 1e10 OR year(month) NOT BETWEEN 1 AND 9999)
QUALIFY export = max(export) OVER (PARTITION BY seller_id, month)
