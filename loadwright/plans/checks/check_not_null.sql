WITH nulls AS (
    SELECT 'tx_id' AS column_name, count(*) - count(tx_id) AS n FROM payments
    UNION ALL SELECT 'tx_ts', count(*) - count(tx_ts) FROM payments
    UNION ALL SELECT 'customer_id', count(*) - count(customer_id) FROM payments
    UNION ALL SELECT 'dept_id', count(*) - count(dept_id) FROM payments
    UNION ALL SELECT 'currency', count(*) - count(currency) FROM payments
    UNION ALL SELECT 'amount', count(*) - count(amount) FROM payments
)
SELECT column_name, 'null_values_in_' || column_name AS code, n AS n_violations
FROM nulls WHERE n > 0
UNION ALL
SELECT 'region_id', 'not_null_check_failed_region_id', NULL
