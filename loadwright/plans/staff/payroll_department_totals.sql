WITH active AS (
    SELECT DISTINCT emp_id, dept_id, coalesce(gross_sal, 0) AS gross_sal
    FROM employees
    WHERE active_flg = 'Y'
), rated AS (
    SELECT *,
           (SELECT arg_max(tax_rate, slab_min) FROM tax_slabs
            WHERE slab_min <= gross_sal AND gross_sal < slab_max) AS rate
    FROM active
)
SELECT dept_id, dept_name,
       count(*) AS headcount,
       count(*) - count(rate) AS n_no_slab,
       sum(gross_sal) AS total_gross,
       sum(gross_sal - gross_sal * rate / 100) AS total_net
FROM rated LEFT JOIN departments USING (dept_id)
GROUP BY dept_id, dept_name
