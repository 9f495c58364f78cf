WITH children AS (
    SELECT 'item_seller' AS link, seller_id AS id, seller_id IN (SELECT seller_id FROM feed_sellers) AS found
    FROM feed_order_items
    UNION ALL SELECT 'order_seller', seller_id, seller_id IN (SELECT seller_id FROM feed_sellers) FROM silver_orders
    UNION ALL SELECT 'item_order', order_id, order_id IN (SELECT order_id FROM feed_orders) FROM feed_order_items
    UNION ALL SELECT 'review_order', order_id, order_id IN (SELECT order_id FROM feed_orders) FROM feed_order_reviews
    UNION ALL SELECT 'order_item', order_id, order_id IN (SELECT order_id FROM feed_order_items) FROM silver_orders
), links AS (SELECT unnest(['item_seller', 'order_seller', 'item_order', 'review_order', 'order_item']) AS link)
SELECT links.link, count(children.link) AS row_count, count(children.link) - count(id) AS null_ids,
       count(id) FILTER (found IS NOT TRUE) AS unmatched_rows,
       count(DISTINCT id) FILTER (found IS NOT TRUE) AS unmatched_ids
FROM links LEFT JOIN children USING (link)
GROUP BY ALL
