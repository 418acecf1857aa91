SELECT row_number() OVER (ORDER BY amount DESC, tx_id) AS row_no,
       tx_id, customer_id, currency, amount
FROM (SELECT DISTINCT * FROM payments)
WHERE amount IS NOT NULL
QUALIFY row_no <= 100
