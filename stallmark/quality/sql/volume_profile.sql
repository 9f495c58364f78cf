SELECT month, count(*) AS seller_rows, min(orders) AS min_orders, max(orders) AS max_orders
FROM gold_seller_month
GROUP BY month
