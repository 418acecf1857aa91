SELECT row_number() OVER (ORDER BY currency NULLS FIRST, amount DESC NULLS LAST, tx_id) AS row_no,
       tx_id, currency, amount
FROM payments
