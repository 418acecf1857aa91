SELECT customer_id, currency,
       count(*) AS n_rows,
       count(DISTINCT tx_id) AS n_tx,
       count(DISTINCT dept_id) AS n_depts,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount,
       avg(amount) AS avg_amount,
       max(tx_ts) AS last_ts
FROM payments
GROUP BY customer_id, currency
