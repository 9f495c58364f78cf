SELECT 'typed_items' AS stage, 'unit_price' AS column_name, count(*) AS row_count,
       count(*) - count(unit_price) AS null_count
FROM typed_lines
UNION ALL SELECT 'typed_orders', 'delivered_at', count(*), count(*) - count(delivered_at) FROM order_versions
UNION ALL SELECT 'silver_items', 'unit_price', count(*), count(*) - count(unit_price) FROM silver_items
UNION ALL SELECT 'gold_seller_month', 'revenue', count(*), count(*) - count(revenue) FROM gold_seller_month
