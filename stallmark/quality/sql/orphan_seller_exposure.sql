WITH tidied AS (
    SELECT DISTINCT seller_id, listed,
           translate(trim(seller_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidy
    FROM (SELECT seller_id, listed FROM typed_lines UNION SELECT seller_id, true FROM feed_sellers)
)
SELECT seller_id, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(round(sum(amount), 2) AS DOUBLE) AS revenue,
       min(_ingested_at) AS first_seen, max(_ingested_at) AS last_seen,
       (SELECT min(b.seller_id) FROM tidied a JOIN tidied b USING (tidy)
        WHERE a.seller_id = l.seller_id AND b.listed) AS suggested_seller_id
FROM typed_lines l
WHERE NOT listed
GROUP BY seller_id
