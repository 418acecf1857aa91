WITH usable AS (
    SELECT *,
           max(max_ref_no) OVER (
               ORDER BY min_ref_no, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS reach
    FROM customer_master
    WHERE min_ref_no < max_ref_no
)
SELECT customer_id, min_ref_no, max_ref_no,
       CASE WHEN min_ref_no < reach THEN 'overlap' ELSE 'gap' END AS problem,
       reach
FROM usable
WHERE min_ref_no <> reach
UNION ALL
SELECT customer_id, min_ref_no, max_ref_no,
       CASE WHEN min_ref_no >= max_ref_no THEN 'empty' ELSE 'null_bound' END,
       NULL
FROM customer_master
WHERE (min_ref_no < max_ref_no) IS NOT TRUE
