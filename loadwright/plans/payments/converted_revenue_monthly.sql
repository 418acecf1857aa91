WITH paid AS (
    SELECT DISTINCT tx_id, customer_id, CAST(tx_ts AS DATE) AS tx_date, currency, amount
    FROM payments
    WHERE tx_ts IS NOT NULL AND amount IS NOT NULL
), rated AS (
    SELECT *,
           (SELECT rate FROM rates_hist
            WHERE ccy = currency AND rate IS NOT NULL AND eff_start <= tx_date
            ORDER BY eff_start DESC, rate_id DESC LIMIT 1) AS dated,
           (SELECT max(rate) FROM rates WHERE ccy = currency) AS listed
    FROM paid
)
SELECT CAST(date_trunc('month', tx_date) AS DATE) AS tx_month,
       coalesce(upper(trim(segment, ' ')), 'UNKNOWN') AS segment,
       count(*) AS n_tx,
       count(*) FILTER (dated IS NULL AND listed IS NOT NULL) AS n_current,
       count(*) FILTER (dated IS NULL AND listed IS NULL) AS n_default,
       sum(CAST(amount AS DOUBLE) * coalesce(dated, listed, 1.0)) AS revenue
FROM rated JOIN customer_master USING (customer_id)
GROUP BY 1, 2
