WITH active AS (
    SELECT DISTINCT emp_id, trim(emp_name, ' ') AS emp_name, dept_id,
           coalesce(gross_sal, 0) AS gross_sal, hire_date, active_flg
    FROM employees
    WHERE active_flg = 'Y'
), rated AS (
    SELECT *,
           (SELECT arg_max(tax_rate, slab_min) FROM tax_slabs
            WHERE slab_min <= gross_sal AND gross_sal < slab_max) AS rate
    FROM active
)
SELECT row_number() OVER (ORDER BY emp_id) AS emp_sk,
       emp_id, emp_name, dept_id, dept_name, gross_sal,
       rate AS tax_rate,
       gross_sal * rate / 100 AS tax_amt,
       gross_sal - gross_sal * rate / 100 AS net_sal,
       CASE WHEN regexp_full_match(hire_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(hire_date AS DATE) END AS hire_date,
       active_flg,
       'DD_INSERT' AS dw_op
FROM rated LEFT JOIN departments USING (dept_id)
