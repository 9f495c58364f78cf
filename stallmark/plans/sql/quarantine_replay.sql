SELECT l.* EXCLUDE (amount, listed, raw), CASE WHEN listed THEN 'released' ELSE 'held' END AS status,
       (SELECT min(arrived_at) FROM feed_sellers s WHERE s.seller_id = l.seller_id) AS released_at
FROM typed_lines l
WHERE NOT EXISTS (SELECT 1 FROM feed_sellers s WHERE s.seller_id = l.seller_id AND arrived_at <= l._ingested_at)
