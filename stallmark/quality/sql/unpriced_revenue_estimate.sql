WITH usual AS (
    SELECT product_id, median(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(27, 9))) AS price
    FROM silver_items GROUP BY product_id
)
SELECT seller_id, month, count(*) AS unpriced_lines, count(quantity * price) AS estimated_lines,
       CAST(round(sum(quantity * price), 3) AS DOUBLE) AS estimated_revenue
FROM dated_items LEFT JOIN usual USING (product_id)
WHERE unit_price IS NULL
GROUP BY ALL
