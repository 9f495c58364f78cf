WITH listings AS (
    SELECT seller_id, arrived_at, min(seller_state) AS seller_state
    FROM feed_sellers WHERE seller_id IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT * FROM listings
    QUALIFY [seller_state] IS DISTINCT FROM lag([seller_state]) OVER (PARTITION BY seller_id ORDER BY arrived_at)
)
SELECT seller_id, CAST(row_number() OVER w AS INTEGER) AS version, arrived_at AS valid_from,
       lead(arrived_at) OVER w AS valid_to, seller_state
FROM moves
WINDOW w AS (PARTITION BY seller_id ORDER BY arrived_at)
