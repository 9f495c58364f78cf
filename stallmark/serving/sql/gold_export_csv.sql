SELECT * REPLACE (nullif(nullif(seller_id, ''), 'NULL') AS seller_id,
                  nullif(nullif(seller_state, ''), 'NULL') AS seller_state)
FROM gold_seller_month
