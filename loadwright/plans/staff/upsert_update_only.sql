WITH target AS (
    SELECT DISTINCT * FROM employees
), source AS (
    SELECT *
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE')
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT t.emp_id, t.emp_name,
       CASE WHEN s.emp_id IS NULL THEN t.gross_sal ELSE s.gross_sal END AS gross_sal,
       CASE WHEN s.emp_id IS NULL THEN t.tax_rate ELSE s.tax_rate END AS tax_rate,
       t.active_flg,
       s.emp_id IS NOT NULL AS updated
FROM target t
LEFT JOIN source s ON s.emp_id = t.emp_id AND t.active_flg = 'Y' AND s.gross_sal > t.gross_sal
