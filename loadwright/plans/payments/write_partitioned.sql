SELECT dept_id,
       count(*) AS n_rows,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount,
       min(tx_ts) AS first_ts,
       max(tx_ts) AS last_ts
FROM payments
GROUP BY dept_id
