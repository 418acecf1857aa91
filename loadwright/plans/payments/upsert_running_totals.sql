SELECT customer_id, currency,
       count(*) AS n_tx,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(24, 2)) AS total_amount,
       min(batch_no) AS first_batch,
       max(batch_no) AS last_batch
FROM (SELECT DISTINCT * FROM payments)
WHERE customer_id IS NOT NULL AND currency IS NOT NULL
GROUP BY customer_id, currency
