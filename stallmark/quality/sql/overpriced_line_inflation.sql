WITH usual AS (SELECT product_id, median(unit_price) AS price FROM silver_items GROUP BY ALL)
SELECT seller_id, month, count(*) AS overpriced_lines, CAST(round(sum(amount), 2) AS DOUBLE) AS reported_revenue,
       CAST(round(sum(quantity * CAST(price AS DECIMAL(27, 7))), 2) AS DOUBLE) AS usual_revenue
FROM dated_items JOIN usual USING (product_id)
WHERE price > 0 AND unit_price >= 20 * price
GROUP BY ALL
