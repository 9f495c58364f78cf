-- Every order row typed, with its place among the versions of its order. Place 1 wins.
WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?Z?)?')
                 THEN TRY_CAST(t AS TIMESTAMP)
                 WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d(:?\d\d)?')
                 THEN make_timestamp(epoch_us(TRY_CAST(t AS TIMESTAMPTZ))) END
            FOR t IN [regexp_replace(raw, '^\s+|\s+$', '', 'g')
                      FOR raw IN [order_purchase_ts, estimated_delivery_at, delivered_at]]] AS times,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY arrived_at DESC, customer_id, order_status, order_purchase_ts, estimated_delivery_at,
                        delivered_at, seller_id, file_name) AS place
    FROM feed_orders
)
SELECT order_id, customer_id, order_status,
       times[1] AS order_purchase_ts, times[2] AS estimated_delivery_at, times[3] AS delivered_at,
       coalesce(seller_id, CASE WHEN regexp_full_match(order_id, 'O\d{1,18}')
                                THEN printf('S%03d', TRY_CAST(order_id[2:] AS BIGINT) % 40 + 1) END) AS seller_id,
       times[3] IS NOT NULL AND times[3] > times[2] AS late,
       file_name AS _source_file, arrived_at AS _ingested_at,
       CAST(date_trunc('month', times[1]) AS DATE) AS month, place,
       [order_id, customer_id, order_status, parsed.order_purchase_ts, parsed.estimated_delivery_at,
        parsed.delivered_at, parsed.seller_id] AS raw
FROM parsed
