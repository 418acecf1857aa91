WITH latest AS (
    SELECT *
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE', 'DD_DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT emp_id, emp_name, dept_id, gross_sal, active_flg, change_id, changed_at
FROM latest WHERE op_code <> 'DD_DELETE'
UNION ALL
SELECT DISTINCT emp_id, emp_name, dept_id, gross_sal, active_flg,
       CAST(NULL AS BIGINT), CAST(NULL AS TIMESTAMP)
FROM employees ANTI JOIN latest USING (emp_id)
