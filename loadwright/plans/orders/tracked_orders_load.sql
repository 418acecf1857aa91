SELECT row_number() OVER (ORDER BY min(batch_no), order_id) AS order_sk, order_id,
       min(batch_no) AS first_batch, max(batch_no) AS last_batch,
       count(DISTINCT batch_no) AS times_merged,
       last(customer_id ORDER BY batch_no) AS customer_id,
       last(amount ORDER BY batch_no) AS amount,
       last(status ORDER BY batch_no) AS status
FROM order_feed
GROUP BY order_id
