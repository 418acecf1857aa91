WITH verdicts AS (
    SELECT 'id_present' AS constraint_name, emp_id IS NOT NULL AS holds FROM employees
    UNION ALL SELECT 'salary_not_negative', gross_sal >= 0 FROM employees
    UNION ALL SELECT 'rate_in_range', tax_rate >= 0 AND tax_rate <= 100 FROM employees
    UNION ALL SELECT 'flag_known', active_flg = 'Y' OR active_flg = 'N' FROM employees
    UNION ALL SELECT 'name_not_blank', trim(emp_name, ' ') <> '' FROM employees
), names AS (
    SELECT unnest(['id_present', 'salary_not_negative', 'rate_in_range', 'flag_known',
                   'name_not_blank']) AS name
)
SELECT name AS constraint_name,
       count(*) FILTER (NOT holds) AS n_false,
       count(constraint_name) - count(holds) AS n_unknown,
       count(*) FILTER (holds) = count(constraint_name) AS passed
FROM names LEFT JOIN verdicts ON name = constraint_name
GROUP BY name
