SELECT * EXCLUDE (amount, listed, raw), 'seller_id not in master (orphan)' AS reason
FROM typed_lines
WHERE NOT listed
