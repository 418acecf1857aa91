SELECT tx_id, currency, amount, rate_id,
       coalesce(rates_hist.rate, 1.0) AS rate,
       CAST(amount AS DOUBLE) * coalesce(rates_hist.rate, 1.0) AS home_amount
FROM (SELECT DISTINCT *, CAST(tx_ts AS DATE) AS tx_date FROM payments)
LEFT JOIN rates_hist ON ccy = currency AND eff_start <= tx_date AND tx_date < eff_end
QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY rate_id DESC) = 1
