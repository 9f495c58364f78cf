SELECT * EXCLUDE (month) FROM dated_orders
