WITH typed_columns AS (
    SELECT 'orders' AS feed, ['order_purchase_ts', 'estimated_delivery_at', 'delivered_at'] AS names
    UNION ALL SELECT 'order_items', ['item_no', 'quantity', 'unit_price', 'freight_value']
    UNION ALL SELECT 'order_reviews', ['review_score', 'review_ts']
), records AS (
    SELECT 'orders' AS feed, raw[4:6] AS raw,
           [order_purchase_ts IS NULL, estimated_delivery_at IS NULL, delivered_at IS NULL] AS nulls
    FROM order_versions
    UNION ALL
    SELECT 'order_items', raw, [item_no IS NULL, quantity IS NULL, unit_price IS NULL, freight_value IS NULL]
    FROM typed_lines
    UNION ALL SELECT 'order_reviews', raw, [review_score IS NULL, review_ts IS NULL] FROM typed_reviews
), cells AS (
    SELECT feed, unnest(names) AS column_name, unnest(raw) AS text, unnest(nulls) AS is_null
    FROM typed_columns LEFT JOIN records USING (feed)
), counted AS (
    SELECT *, count(text) FILTER (is_null) OVER (PARTITION BY column_name, text) AS times_bad FROM cells
)
SELECT feed, column_name, count(*) FILTER (is_null AND text IS NULL) AS missing,
       count(text) FILTER (is_null) AS unreadable, count(*) FILTER (NOT is_null) AS readable,
       first(text ORDER BY times_bad DESC, text) FILTER (times_bad > 0) AS top_bad_value,
       max(times_bad) AS top_bad_count
FROM counted
GROUP BY ALL
