WITH known AS (SELECT * FROM current_summary WHERE orders > 0 AND late_orders IS NOT NULL), splits AS (
    SELECT seller_id, s.month,
           sum(k.orders) FILTER (k.month < s.month) AS n_before, sum(k.orders) FILTER (k.month >= s.month) AS n_after,
           sum(k.late_orders) FILTER (k.month < s.month) AS late_before,
           sum(k.late_orders) FILTER (k.month >= s.month) AS late_after,
           late_after * n_before - late_before * n_after AS excess
    FROM known s JOIN known k USING (seller_id) GROUP BY seller_id, s.month
)
SELECT seller_id, month AS change_month, CAST(n_before AS BIGINT) AS orders_before,
       CAST(n_after AS BIGINT) AS orders_after, late_before / n_before AS late_share_before,
       late_after / n_after AS late_share_after
FROM splits
WHERE excess > 0
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY excess DESC, month) = 1
