SELECT row_number() OVER (ORDER BY tx_id) AS tx_sk,
       tx_id, tx_ts, currency, amount,
       coalesce((SELECT max(rate) FROM rates WHERE ccy = currency), 1.0) AS rate
FROM (SELECT DISTINCT * FROM payments)
