SELECT tx_id, amount,
       rank() OVER (ORDER BY amount NULLS FIRST) AS amount_rank,
       dense_rank() OVER (ORDER BY amount NULLS FIRST) AS amount_dense_rank
FROM (SELECT DISTINCT * FROM payments)
