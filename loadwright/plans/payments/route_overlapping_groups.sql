SELECT 'large' AS route, tx_id, customer_id, amount FROM payments WHERE amount >= 1000
UNION ALL
SELECT 'refund', tx_id, customer_id, amount FROM payments WHERE amount < 0
UNION ALL
SELECT 'unassigned', tx_id, customer_id, amount
FROM payments WHERE customer_id IS NULL OR dept_id IS NULL
UNION ALL
SELECT 'noted', tx_id, customer_id, amount FROM payments WHERE memo <> ''
