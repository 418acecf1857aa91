SELECT status,
       CAST(order_id AS VARCHAR) AS order_id,
       CAST(round(amount, 1) AS DECIMAL(16, 1)) AS amount,
       CAST(order_date AS TIMESTAMP) AS order_date,
       CAST(batch_no AS BIGINT) AS batch_no,
       CAST(NULL AS DECIMAL(5, 2)) AS discount
FROM order_feed
