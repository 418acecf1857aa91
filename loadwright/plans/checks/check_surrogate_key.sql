WITH counts AS (
    SELECT 'employee_changes' AS table_name, 'change_id' AS key, change_id AS id, count(*) AS n
    FROM employee_changes GROUP BY change_id
    UNION ALL
    SELECT 'employee_changes', 'emp_id', emp_id, count(*) FROM employee_changes GROUP BY emp_id
    UNION ALL
    SELECT 'payments', 'tx_id', tx_id, count(*) FROM payments GROUP BY tx_id
)
SELECT table_name, 'surrogate_key_nulls_in_' || key AS code, n AS n_violations
FROM counts WHERE id IS NULL
UNION ALL
SELECT table_name, 'surrogate_key_duplicates_in_' || key, count(*)
FROM counts WHERE n > 1 GROUP BY table_name, key
UNION ALL
SELECT 'payments', 'surrogate_key_validation_failed_tx_sk', NULL
