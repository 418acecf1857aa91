WITH month_ends AS (
    SELECT last_day(make_date(2024, month, 1)) AS month_end FROM range(1, 13) months(month)
), events AS (
    SELECT emp_id, dept_id, gross_sal, active_flg, op_code, changed_at, change_id
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE', 'DD_DELETE')
    UNION ALL
    SELECT emp_id, dept_id, gross_sal, active_flg, 'extract', NULL, NULL FROM employees
), states AS (
    SELECT *
    FROM month_ends JOIN events ON changed_at IS NULL OR CAST(changed_at AS DATE) <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, emp_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    ) = 1
)
SELECT month_end, dept_id, count(*) AS headcount, sum(coalesce(gross_sal, 0)) AS total_gross
FROM states
WHERE op_code <> 'DD_DELETE' AND active_flg = 'Y'
GROUP BY month_end, dept_id
