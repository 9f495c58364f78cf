SELECT seller_id, month, count(*) AS lines, count(*) FILTER (surplus) AS surplus_lines,
       CAST(round(sum(amount) FILTER (surplus), 2) AS DOUBLE) AS surplus_revenue
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY order_id, item_no, seller_id, product_id, quantity, unit_price, freight_value
           ) > 1 AS surplus
    FROM dated_items WHERE item_no IS NOT NULL
)
GROUP BY seller_id, month
HAVING surplus_lines > 0
