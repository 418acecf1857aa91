SELECT coalesce(p.customer_id, c.customer_id) AS customer_id, tx_id, amount, customer_name,
       CASE WHEN tx_id IS NULL THEN 'customer_only'
            WHEN c.customer_id IS NULL THEN 'tx_only'
            ELSE 'both' END AS side
FROM payments p FULL JOIN customer_master c ON p.customer_id = c.customer_id
