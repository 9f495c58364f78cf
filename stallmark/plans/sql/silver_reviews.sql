SELECT review_id, order_id, review_score, review_ts FROM typed_reviews
