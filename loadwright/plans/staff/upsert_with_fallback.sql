WITH target AS (
    SELECT DISTINCT emp_id, active_flg FROM employees
), changes AS (
    SELECT emp_id, active_flg, change_id FROM employee_changes WHERE emp_id IS NOT NULL
), latest AS (
    SELECT * FROM changes QUALIFY change_id = max(change_id) OVER (PARTITION BY emp_id)
), clash AS (
    SELECT count(*) > count(DISTINCT emp_id) AS fails FROM changes SEMI JOIN target USING (emp_id)
), outcomes AS (
    SELECT 'clean' AS scenario, 'merge_ok' AS code
    UNION ALL SELECT 'ambiguous', if(fails, 'merge_failed', 'merge_ok') FROM clash
    UNION ALL SELECT 'broken', 'merge_failed'
    UNION ALL SELECT 'broken_fallback', 'overwrite_fallback_ok'
), stored AS (
    SELECT scenario, emp_id, active_flg FROM outcomes JOIN target
        ON code = 'merge_failed'
        OR (code = 'merge_ok' AND emp_id NOT IN (SELECT emp_id FROM changes))
    UNION ALL
    SELECT scenario, emp_id, active_flg FROM outcomes JOIN latest
        ON scenario IN ('clean', 'broken_fallback')
    UNION ALL
    SELECT scenario, emp_id, active_flg FROM outcomes JOIN changes
        ON scenario = 'ambiguous' AND code = 'merge_ok'
)
SELECT scenario,
       code <> 'merge_failed' AS ok,
       code,
       count(emp_id) AS target_rows,
       count(*) FILTER (active_flg = 'Y') AS active_rows
FROM outcomes LEFT JOIN stored USING (scenario)
GROUP BY scenario, code
