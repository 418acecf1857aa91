WITH checked AS (
    SELECT *,
           CASE WHEN customer_id IS NULL THEN 'null_values_in_customer_id'
                WHEN order_date IS NULL THEN 'null_values_in_order_date'
                WHEN amount IS NULL THEN 'null_values_in_amount' END AS reason
    FROM order_feed
)
SELECT CASE WHEN reason IS NOT NULL THEN 'QUARANTINE'
            WHEN amount > 7000 THEN 'HIGH'
            WHEN amount >= 3000 THEN 'MID'
            ELSE 'LOW' END AS route,
       order_id, batch_no, amount, reason
FROM checked
