SELECT *, lines_in = lines_kept + lines_rejected AS balanced
FROM (
    SELECT (SELECT count(*) FROM feed_order_items) AS lines_in, (SELECT count(*) FROM silver_items) AS lines_kept,
           count(*) AS lines_rejected, count(*) - count(seller_id) AS rejected_null_seller
    FROM silver_rejects
)
