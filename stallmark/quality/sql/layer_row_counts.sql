SELECT split_part(table_name, '_', 1) AS layer, *
FROM (
    SELECT unnest(['bronze_sellers', 'silver_sellers']) AS table_name, count(*) AS row_count FROM feed_sellers
    UNION ALL SELECT 'bronze_orders', count(*) FROM feed_orders
    UNION ALL SELECT 'bronze_order_items', count(*) FROM feed_order_items
    UNION ALL SELECT 'bronze_order_reviews', count(*) FROM feed_order_reviews
    UNION ALL SELECT 'silver_orders', count(*) FROM silver_orders
    UNION ALL SELECT 'silver_items', count(*) FROM silver_items
    UNION ALL SELECT 'silver_rejects', count(*) FROM silver_rejects
    UNION ALL SELECT 'silver_reviews', count(*) FROM silver_reviews
    UNION ALL SELECT 'gold_seller_month', count(*) FROM gold_seller_month
)
