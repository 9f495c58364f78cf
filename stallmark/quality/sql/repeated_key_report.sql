SELECT feed, raw[1] AS record_id, CASE WHEN feed = 'order_items' THEN raw[2] END AS item_no,
       count(*) AS row_count, count(DISTINCT raw) AS variants, count(DISTINCT file_name) AS files
FROM feed_records
WHERE record_id IS NOT NULL AND (feed <> 'order_items' OR item_no IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
