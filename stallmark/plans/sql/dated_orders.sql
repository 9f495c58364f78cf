SELECT * EXCLUDE (place, raw) FROM order_versions WHERE place = 1
