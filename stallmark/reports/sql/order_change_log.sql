WITH arrivals AS (
    SELECT * FROM order_versions WHERE order_id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY order_id, _ingested_at)
), changes AS (
    SELECT *, lag(raw) OVER (PARTITION BY order_id ORDER BY _ingested_at) AS previous
    FROM arrivals QUALIFY raw IS DISTINCT FROM previous
)
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, _ingested_at AS valid_from,
       lead(_ingested_at) OVER w AS valid_to, order_status,
       CASE WHEN previous IS NOT NULL THEN array_to_string([
           name FOR name, i IN ['customer_id', 'order_status', 'order_purchase_ts', 'estimated_delivery_at',
                                'delivered_at', 'seller_id']
           IF raw[i + 1] IS DISTINCT FROM previous[i + 1]], ',') END AS changed_columns,
       sha256(coalesce(array_to_string([v FOR v IN raw IF v <> ''], '|'), '')) AS _row_hash
FROM changes
WINDOW w AS (PARTITION BY order_id ORDER BY _ingested_at)
