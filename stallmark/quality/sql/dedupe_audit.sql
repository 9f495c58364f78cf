SELECT count(*) AS rows_before, count(*) FILTER (place = 1) AS rows_after, count(*) FILTER (place > 1) AS rows_dropped,
       count(*) FILTER (place > 1 AND raw IS NOT DISTINCT FROM kept) AS dropped_identical,
       count(*) FILTER (raw IS DISTINCT FROM kept) AS dropped_different
FROM (SELECT place, raw, first_value(raw) OVER (PARTITION BY order_id ORDER BY place) AS kept FROM order_versions)
