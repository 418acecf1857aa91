WITH active AS (
    SELECT DISTINCT emp_id, trim(emp_name, ' ') AS emp_name, dept_id,
           gross_sal * tax_rate / 100 AS tax_amt,
           gross_sal - gross_sal * tax_rate / 100 AS net_sal
    FROM employees
    WHERE active_flg = 'Y'
)
SELECT row_number() OVER (ORDER BY emp_id, block.dept_id) AS emp_sk,
       emp_id, emp_name, active.dept_id, own.dept_name,
       block.dept_id AS range_dept_id,
       block.dept_name AS range_dept_name,
       tax_amt, net_sal,
       CASE WHEN net_sal < 90000 THEN 'LOW'
            WHEN net_sal < 110000 THEN 'MID'
            WHEN net_sal >= 110000 THEN 'HIGH' END AS bucket
FROM active
LEFT JOIN departments own ON own.dept_id = active.dept_id
LEFT JOIN departments block ON block.min_emp_id <= emp_id AND emp_id < block.max_emp_id
