SELECT tx_id, customer_id, tx_ts,
       row_number() OVER (PARTITION BY customer_id ORDER BY tx_ts NULLS FIRST, tx_id) AS seq_no
FROM (SELECT DISTINCT * FROM payments)
