WITH offered AS (
    SELECT DISTINCT -1e18 AS batch, emp_id, emp_name, dept_id, gross_sal, active_flg FROM employees
    UNION ALL
    SELECT batch_no, emp_id, emp_name, dept_id, gross_sal, active_flg
    FROM employee_changes
    WHERE emp_id IS NOT NULL AND op_code IN ('DD_INSERT', 'DD_UPDATE')
    QUALIFY row_number() OVER (PARTITION BY batch_no, emp_id ORDER BY change_id DESC) = 1
), merged AS (
    SELECT emp_id, trim(emp_name, ' ') AS emp_name, dept_id, coalesce(gross_sal, 0) AS gross_sal,
           min(batch) OVER (PARTITION BY emp_id) AS first_batch,
           batch AS last_batch
    FROM offered
    WHERE active_flg = 'Y'
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY batch DESC) = 1
), rated AS (
    SELECT *,
           (SELECT arg_max(tax_rate, slab_min) FROM tax_slabs
            WHERE slab_min <= gross_sal AND gross_sal < slab_max) AS rate
    FROM merged
)
SELECT row_number() OVER (ORDER BY first_batch, emp_id) AS emp_sk,
       emp_id, emp_name, dept_id, dept_name, gross_sal,
       rate AS tax_rate,
       gross_sal - gross_sal * rate / 100 AS net_sal,
       CASE WHEN first_batch = last_batch THEN 'DD_INSERT' ELSE 'DD_UPDATE' END AS dw_op
FROM rated LEFT JOIN departments USING (dept_id)
