WITH paid AS (
    SELECT tx_id, customer_id, CAST(tx_ts AS DATE) AS tx_date FROM payments
), nearest AS (
    SELECT days.customer_id, tx_date, order_id, order_date, amount AS order_amount
    FROM (SELECT DISTINCT customer_id, tx_date FROM paid) days
    JOIN order_feed ON order_feed.customer_id = days.customer_id AND order_date <= tx_date
    QUALIFY row_number() OVER (
        PARTITION BY days.customer_id, tx_date
        ORDER BY order_date DESC, order_id DESC, batch_no DESC
    ) = 1
)
SELECT tx_id, customer_id, tx_date, order_id, order_date, order_amount
FROM paid LEFT JOIN nearest USING (customer_id, tx_date)
