SELECT * EXCLUDE (amount, listed, raw) FROM typed_lines WHERE listed
