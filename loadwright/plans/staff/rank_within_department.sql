SELECT emp_id, dept_id, gross_sal,
       row_number() OVER (PARTITION BY dept_id ORDER BY gross_sal DESC NULLS LAST, emp_id) AS row_no,
       rank() OVER by_salary AS sal_rank,
       dense_rank() OVER by_salary AS sal_dense_rank
FROM (SELECT DISTINCT * FROM employees)
WINDOW by_salary AS (PARTITION BY dept_id ORDER BY gross_sal DESC NULLS LAST)
