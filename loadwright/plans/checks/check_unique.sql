WITH counts AS (
    SELECT 'employees' AS table_name, 'emp_id' AS key, count(*) AS n FROM employees GROUP BY emp_id
    UNION ALL
    SELECT 'employee_changes', 'change_id', count(*) FROM employee_changes GROUP BY change_id
    UNION ALL
    SELECT 'employee_changes', 'emp_id_changed_at', count(*)
    FROM employee_changes GROUP BY emp_id, changed_at
    UNION ALL
    SELECT 'order_feed', 'order_id', count(*) FROM order_feed GROUP BY order_id
    UNION ALL
    SELECT 'order_feed', 'order_id_batch_no', count(*) FROM order_feed GROUP BY order_id, batch_no
    UNION ALL
    SELECT 'payments', 'customer_id_ref_no', count(*) FROM payments GROUP BY customer_id, ref_no
)
SELECT table_name,
       'duplicate_keys_in_' || key AS code,
       count(*) AS n_keys,
       CAST(sum(n) AS BIGINT) AS n_rows,
       max(n) AS max_rows
FROM counts
WHERE n > 1
GROUP BY table_name, key
