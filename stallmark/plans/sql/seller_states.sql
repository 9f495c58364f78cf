SELECT seller_id, seller_state
FROM feed_sellers
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY arrived_at DESC, seller_state) = 1
