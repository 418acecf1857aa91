WITH target AS (
    SELECT DISTINCT * FROM employees
), source AS (
    SELECT *
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * FROM target ANTI JOIN source USING (emp_id)
UNION ALL
SELECT emp_id, emp_name, dept_id, gross_sal, tax_rate, active_flg, hire_date FROM source
UNION ALL
SELECT emp_id, emp_name, dept_id, gross_sal, tax_rate, active_flg, hire_date
FROM employee_changes
WHERE emp_id IS NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE')
