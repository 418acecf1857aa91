WITH target AS (
    SELECT DISTINCT * FROM employees
), latest AS (
    SELECT *
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE', 'DD_DELETE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
), compared AS (
    SELECT emp_id,
           concat_ws(',',
               CASE WHEN s.emp_name IS DISTINCT FROM t.emp_name THEN 'emp_name' END,
               CASE WHEN s.dept_id IS DISTINCT FROM t.dept_id THEN 'dept_id' END,
               CASE WHEN s.gross_sal IS DISTINCT FROM t.gross_sal THEN 'gross_sal' END,
               CASE WHEN s.tax_rate IS DISTINCT FROM t.tax_rate THEN 'tax_rate' END,
               CASE WHEN s.active_flg IS DISTINCT FROM t.active_flg THEN 'active_flg' END,
               CASE WHEN s.hire_date IS DISTINCT FROM t.hire_date THEN 'hire_date' END
           ) AS changed_columns
    FROM latest s JOIN target t USING (emp_id)
    WHERE op_code <> 'DD_DELETE'
)
SELECT emp_id, 'values_differ' AS difference, changed_columns
FROM compared WHERE changed_columns <> ''
UNION ALL
SELECT emp_id, 'missing_in_target', NULL
FROM latest ANTI JOIN target USING (emp_id) WHERE op_code <> 'DD_DELETE'
UNION ALL
SELECT emp_id, 'missing_in_source', NULL
FROM latest SEMI JOIN target USING (emp_id) WHERE op_code = 'DD_DELETE'
