WITH RECURSIVE offers AS (SELECT DISTINCT seller_id, product_id FROM silver_items), links AS (
    SELECT DISTINCT a.seller_id, b.seller_id AS peer FROM offers a JOIN offers b USING (product_id)
), reached AS (
    SELECT DISTINCT seller_id, seller_id AS origin FROM offers
    UNION
    SELECT peer, origin FROM reached JOIN links USING (seller_id) WHERE origin < peer
), record AS (
    SELECT seller_id, count(*) AS n, count(*) FILTER (late) AS k
    FROM silver_orders WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT seller_id, group_id, count(*) OVER peers AS group_size, k / n AS late_share,
       sum(k) OVER peers / sum(n) OVER peers AS group_late_share
FROM (SELECT seller_id, min(origin) AS group_id FROM reached GROUP BY ALL) LEFT JOIN record USING (seller_id)
WINDOW peers AS (PARTITION BY group_id)
