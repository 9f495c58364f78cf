SELECT feed, file_name, count(*) AS row_count, count(DISTINCT digest) AS distinct_hashes,
       min(digest) AS min_hash, max(digest) AS max_hash
FROM (SELECT *, sha256(coalesce(array_to_string([v FOR v IN raw IF v <> ''], '|'), '')) AS digest FROM feed_records)
GROUP BY ALL
