SELECT CASE WHEN active_flg = 'Y' THEN 'ACTIVE' ELSE 'INACTIVE' END AS route,
       emp_id, emp_name, dept_id, active_flg
FROM employees
WHERE active_flg IS NOT NULL
