WITH counts AS (
    SELECT 'employees' AS source_name, count(*) AS rows_read,
           count(*) FILTER (complete) AS rows_complete,
           count(DISTINCT emp_id) FILTER (complete) AS rows_loaded
    FROM (SELECT *, emp_id IS NOT NULL AND dept_id IS NOT NULL AS complete FROM employees)
    UNION ALL
    SELECT 'order_feed', count(*), count(*) FILTER (complete),
           count(DISTINCT (order_id, batch_no)) FILTER (complete)
    FROM (SELECT *, customer_id IS NOT NULL AND order_date IS NOT NULL AS complete FROM order_feed)
    UNION ALL
    SELECT 'payments', count(*), count(*) FILTER (complete), count(DISTINCT tx_id) FILTER (complete)
    FROM (SELECT *, tx_ts IS NOT NULL AND amount IS NOT NULL AS complete FROM payments)
)
SELECT source_name, rows_read,
       rows_read - rows_complete AS rows_rejected,
       rows_complete - rows_loaded AS rows_repeated,
       rows_loaded,
       nullif(rows_loaded, 0) AS max_sk
FROM counts
