WITH paid AS (
    SELECT tx_id, currency, CAST(tx_ts AS DATE) AS tx_date FROM payments
), nearest AS (
    SELECT currency, tx_date, rate_id, eff_start, rate
    FROM (SELECT DISTINCT currency, tx_date FROM paid)
    JOIN rates_hist ON ccy = currency AND eff_start >= tx_date
    QUALIFY row_number() OVER (PARTITION BY currency, tx_date ORDER BY eff_start, rate_id DESC) = 1
)
SELECT tx_id, currency, tx_date, rate_id, eff_start, rate
FROM paid LEFT JOIN nearest USING (currency, tx_date)
