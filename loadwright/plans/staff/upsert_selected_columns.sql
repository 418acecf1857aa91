WITH target AS (
    SELECT DISTINCT * FROM employees
), source AS (
    SELECT *
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT emp_id, t.emp_name, s.dept_id, s.gross_sal, t.tax_rate, t.active_flg, t.hire_date,
       'updated' AS outcome
FROM target t JOIN source s USING (emp_id)
UNION ALL
SELECT emp_id, emp_name, dept_id, gross_sal, NULL, active_flg, NULL, 'inserted'
FROM source ANTI JOIN target USING (emp_id)
UNION ALL
SELECT *, 'kept' FROM target ANTI JOIN source USING (emp_id)
