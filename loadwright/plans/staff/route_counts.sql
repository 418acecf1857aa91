WITH staff AS (
    SELECT *, gross_sal - (gross_sal * tax_rate) / 100 AS net_sal FROM employees
)
SELECT 'LOW' AS route, count(*) AS n_rows FROM staff WHERE net_sal < 90000
UNION ALL SELECT 'MID', count(*) FROM staff WHERE net_sal >= 90000 AND net_sal < 110000
UNION ALL SELECT 'HIGH', count(*) FROM staff WHERE net_sal >= 110000
UNION ALL SELECT 'ACTIVE', count(*) FROM staff WHERE active_flg = 'Y'
UNION ALL SELECT 'NO_ID', count(*) FROM staff WHERE emp_id IS NULL
