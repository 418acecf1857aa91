WITH yearly AS (
    SELECT *, coalesce(gross_sal, 0) AS pay FROM employees
)
SELECT emp_id, emp_name,
       pay / 12 AS gross_sal,
       pay * tax_rate / 100 AS tax_amt,
       pay - pay * tax_rate / 100 AS net_sal,
       active_flg = 'Y' AS is_active
FROM yearly
WHERE pay - pay * tax_rate / 100 >= 0
