-- Every order line typed, with its exact value and whether its seller is listed.
WITH parsed AS (
    SELECT *,
           [TRY_CAST(regexp_extract(t, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) FOR t IN [item_no, quantity]] AS counts,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
                  AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) END
            FOR t IN [unit_price, freight_value]] AS amounts
    FROM feed_order_items
)
SELECT order_id, counts[1] AS item_no, seller_id, product_id, counts[2] AS quantity,
       amounts[1] AS unit_price, amounts[2] AS freight_value,
       file_name AS _source_file, arrived_at AS _ingested_at,
       counts[2] * CAST(CAST(amounts[1] AS VARCHAR) AS DECIMAL(27, 9)) AS amount,
       EXISTS (SELECT 1 FROM feed_sellers s WHERE s.seller_id = parsed.seller_id) AS listed,
       [parsed.item_no, parsed.quantity, parsed.unit_price, parsed.freight_value] AS raw
FROM parsed
