SELECT 'orders' AS feed, _source_file AS file_name, max(_ingested_at) AS arrived_at, count(*) AS rows_in,
       count(*) FILTER (place = 1) AS rows_kept, count(*) FILTER (place > 1) AS rows_superseded, 0 AS rows_quarantined
FROM order_versions GROUP BY _source_file
UNION ALL
SELECT 'order_items', _source_file, max(_ingested_at), count(*), count(*) FILTER (listed), 0,
       count(*) FILTER (NOT listed)
FROM typed_lines GROUP BY _source_file
