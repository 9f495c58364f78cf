SELECT seller_id, month,
       CASE WHEN a.orders IS NULL THEN 'added' WHEN b.orders IS NULL THEN 'removed' ELSE 'changed' END AS change,
       a.orders AS orders_closed, b.orders AS orders_current, a.revenue AS revenue_closed,
       b.revenue AS revenue_current, a.late_orders AS late_orders_closed, b.late_orders AS late_orders_current,
       a.avg_review_score AS score_closed, b.avg_review_score AS score_current
FROM scorecard_before_april a FULL JOIN gold_seller_month b USING (seller_id, month)
WHERE seller_id IS NOT NULL AND month < '2025-04-01'
  AND (a.orders, a.revenue, a.late_orders, a.avg_review_score)
      IS DISTINCT FROM (b.orders, b.revenue, b.late_orders, b.avg_review_score)
