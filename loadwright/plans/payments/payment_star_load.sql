WITH facts AS (SELECT DISTINCT tx_id, batch_no, customer_id, amount FROM payments),
members AS (
  SELECT customer_id, customer_name, NULL::INTEGER AS added_in_batch FROM customer_master
  UNION ALL
  SELECT customer_id, NULL, min(batch_no)
  FROM facts ANTI JOIN customer_master USING (customer_id)
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
  UNION ALL
  SELECT NULL, NULL, NULL
)
SELECT row_number() OVER (ORDER BY added_in_batch NULLS FIRST, m.customer_id NULLS FIRST) - 1
         AS customer_sk,
       m.customer_id, customer_name, added_in_batch,
       count(tx_id) AS n_payments, sum(amount)::DECIMAL(24, 2) AS total_amount
FROM members m LEFT JOIN facts f ON m.customer_id IS NOT DISTINCT FROM f.customer_id
GROUP BY m.customer_id, customer_name, added_in_batch
