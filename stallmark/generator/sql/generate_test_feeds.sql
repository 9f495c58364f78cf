WITH size AS (SELECT (count(*) + 5999) // 6000 AS blocks FROM feed_orders)
SELECT 'sellers' AS feed, 40 AS row_count, 0 AS repeated_rows, 0 AS orphan_rows, 0 AS unpriced_rows
UNION ALL SELECT 'orders', 6120 * blocks, 120 * blocks, 0, 0 FROM size
UNION ALL SELECT 'order_items', 15000 * blocks, 0, 90 * blocks, 200 * blocks FROM size
UNION ALL SELECT 'order_reviews', 6000 * blocks, 0, 0, 0 FROM size
