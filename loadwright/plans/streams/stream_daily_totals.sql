SELECT CAST(tx_ts AS DATE) AS tx_date, currency,
       count(*) AS n_tx,
       CAST(sum(amount) AS DECIMAL(24, 2)) AS total_amount
FROM (SELECT DISTINCT * FROM payments)
WHERE tx_ts IS NOT NULL
GROUP BY 1, 2
