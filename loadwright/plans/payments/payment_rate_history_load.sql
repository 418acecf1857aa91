SELECT tx_id, tx_date, currency, amount, rate_id, rate
FROM (SELECT *, CAST(tx_ts AS DATE) AS tx_date FROM payments)
LEFT JOIN rates_hist ON ccy = currency AND eff_start <= tx_date AND tx_date < eff_end
