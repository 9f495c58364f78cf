-- Every raw row of the four feeds, with its source values as a list.
SELECT 'sellers' AS feed, [seller_id, seller_state, seller_city] AS raw, file_name FROM feed_sellers
UNION ALL SELECT 'orders', raw, _source_file FROM order_versions
UNION ALL
SELECT 'order_items', [order_id, item_no, seller_id, product_id, quantity, unit_price, freight_value], file_name
FROM feed_order_items
UNION ALL SELECT 'order_reviews', [review_id, order_id, review_score, review_ts], file_name FROM feed_order_reviews
