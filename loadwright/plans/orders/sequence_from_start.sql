SELECT order_id, batch_no, order_date,
       2147483599 + row_number() OVER (ORDER BY order_date NULLS FIRST, order_id, batch_no)
           AS order_sk,
       2147483599 + row_number() OVER (PARTITION BY batch_no ORDER BY order_date NULLS FIRST, order_id)
           AS batch_sk
FROM (SELECT DISTINCT * FROM order_feed)
