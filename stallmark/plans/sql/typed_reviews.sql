SELECT review_id, order_id,
       TRY_CAST(regexp_extract(r.review_score, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS review_score,
       CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?Z?)?')
            THEN TRY_CAST(t AS TIMESTAMP)
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d(:?\d\d)?')
            THEN make_timestamp(epoch_us(TRY_CAST(t AS TIMESTAMPTZ))) END AS review_ts,
       arrived_at, [r.review_score, r.review_ts] AS raw
FROM (SELECT *, regexp_replace(review_ts, '^\s+|\s+$', '', 'g') AS t FROM feed_order_reviews) r
