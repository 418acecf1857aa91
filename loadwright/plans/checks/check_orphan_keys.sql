WITH orphans AS (
    SELECT 'employees' AS table_name, 'dept_id' AS column_name, dept_id AS key_value
    FROM employees ANTI JOIN departments USING (dept_id)
    UNION ALL
    SELECT 'payments', 'dept_id', dept_id FROM payments ANTI JOIN departments USING (dept_id)
    UNION ALL
    SELECT 'order_feed', 'customer_id', customer_id
    FROM order_feed ANTI JOIN customer_master USING (customer_id)
    UNION ALL
    SELECT 'payments', 'customer_id', customer_id
    FROM payments ANTI JOIN customer_master USING (customer_id)
)
SELECT table_name, column_name, key_value, count(*) AS n_rows
FROM orphans
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
