SELECT seller_id, month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       count(*) FILTER (unit_price IS NULL) AS unpriced_lines, CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(27, 9))), 2) AS DOUBLE) AS freight
FROM dated_items
GROUP BY ALL
