SELECT * FROM gold_seller_month
