SELECT 'extract' AS branch, emp_id, dept_id, emp_name, active_flg FROM employees
UNION ALL
SELECT 'inserts', emp_id, dept_id, emp_name, active_flg
FROM employee_changes WHERE op_code = 'DD_INSERT'
UNION ALL
SELECT 'updates', emp_id, dept_id, emp_name, active_flg
FROM employee_changes WHERE op_code = 'DD_UPDATE'
