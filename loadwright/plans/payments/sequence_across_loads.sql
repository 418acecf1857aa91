WITH keyed AS (
    SELECT row_number() OVER (ORDER BY batch_no, tx_id) AS tx_sk, tx_id, batch_no
    FROM (SELECT DISTINCT * FROM payments)
)
SELECT *,
       min(tx_sk) OVER (PARTITION BY batch_no) AS block_start,
       max(tx_sk) OVER (PARTITION BY batch_no) AS block_end
FROM keyed
