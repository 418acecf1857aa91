SELECT count(*) AS n_rows,
       count(DISTINCT tx_id) AS n_tx,
       count(DISTINCT customer_id) AS n_customers,
       count(amount) AS n_amounts,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount,
       min(amount) AS min_amount,
       max(amount) AS max_amount
FROM payments
