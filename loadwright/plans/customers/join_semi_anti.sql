WITH ordered AS (
    SELECT customer_id, customer_name FROM customer_master SEMI JOIN order_feed USING (customer_id)
), never_paid AS (
    SELECT customer_id, customer_name
    FROM customer_master ANTI JOIN (SELECT * FROM payments WHERE amount > 0) USING (customer_id)
)
SELECT 'ordered' AS list_name, * FROM ordered
UNION ALL SELECT 'never_paid', * FROM never_paid
UNION ALL SELECT 'ordered_never_paid', * FROM ordered SEMI JOIN never_paid USING (customer_id)
