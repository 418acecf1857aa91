SELECT CASE WHEN gross_sal < 3000 THEN 'LOW' WHEN gross_sal <= 7000 THEN 'MID' ELSE 'HIGH' END
           AS bucket,
       emp_id, emp_name, dept_id, gross_sal
FROM employees
WHERE gross_sal IS NOT NULL
