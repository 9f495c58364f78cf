SELECT CASE WHEN NOT listed THEN 'unknown_seller' WHEN amount IS NULL THEN 'unpriced'
            WHEN o.order_id IS NULL THEN 'no_order' WHEN o.month IS NULL THEN 'no_purchase_time'
            WHEN g.seller_id IS NULL THEN 'no_seller_month' ELSE 'counted' END AS outcome,
       count(*) AS lines, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue
FROM typed_lines l
LEFT JOIN dated_orders o ON o.order_id = l.order_id
LEFT JOIN gold_seller_month g ON g.seller_id = l.seller_id AND g.month = o.month
GROUP BY outcome
