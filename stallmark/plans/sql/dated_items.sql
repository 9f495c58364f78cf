SELECT l.*, o.month
FROM typed_lines l JOIN dated_orders o USING (order_id)
WHERE l.listed AND o.month IS NOT NULL
