WITH keys AS (
    SELECT 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value FROM payments
    UNION ALL SELECT 'dept_id', CAST(dept_id AS VARCHAR) FROM payments
    UNION ALL SELECT 'currency', currency FROM payments
)
SELECT column_name, key_value, count(*) AS approx_rows
FROM keys
GROUP BY column_name, key_value
HAVING 100 * count(*) >= (SELECT count(*) FROM payments)
