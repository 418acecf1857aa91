SELECT row_number() OVER (ORDER BY tx_id) AS fact_sk,
       tx_id AS fact_id, dept_id, amount AS metric, dept_name
FROM (SELECT DISTINCT * FROM payments) LEFT JOIN departments USING (dept_id)
