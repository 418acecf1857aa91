WITH loaded AS (
    SELECT order_id, customer_id, order_date, amount, customer_name,
           min(batch_no) OVER (PARTITION BY order_id) AS first_batch
    FROM order_feed JOIN customer_master USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY first_batch, order_id) AS order_sk,
       order_id, customer_id, order_date, amount, customer_name
FROM loaded
