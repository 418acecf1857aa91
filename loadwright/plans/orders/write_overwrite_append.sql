SELECT batch_no,
       count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_id) AS n_customers,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
FROM order_feed
GROUP BY batch_no
