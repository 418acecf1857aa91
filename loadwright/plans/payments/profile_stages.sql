WITH deduplicated AS (
    SELECT DISTINCT tx_id, dept_id, currency, amount FROM payments
), filtered AS (
    SELECT * FROM deduplicated WHERE amount > 0
), joined AS (
    SELECT * FROM filtered JOIN departments USING (dept_id)
), stages AS (
    SELECT 1 AS stage_no, 'source' AS stage, count(*) AS n_rows, '' AS added FROM payments
    UNION ALL SELECT 2, 'deduplicated', count(*), '' FROM deduplicated
    UNION ALL SELECT 3, 'filtered', count(*), '' FROM filtered
    UNION ALL SELECT 4, 'joined', count(*), ';dept_name:string' FROM joined
    UNION ALL SELECT 5, 'looked_up', count(*), ';dept_name:string;rate:double'
              FROM joined LEFT JOIN rates ON ccy = currency
)
SELECT stage_no, stage, n_rows,
       'tx_id:bigint;dept_id:bigint;currency:string;amount:decimal(14,2)' || added AS schema_text
FROM stages
