WITH versions AS (
    SELECT DISTINCT *, strftime(order_date, '%Y-%m') AS order_month FROM order_feed
), steps AS (
    SELECT *,
           row_number() OVER in_turn > 1
               AND order_month IS DISTINCT FROM lag(order_month) OVER in_turn AS moved
    FROM versions
    WINDOW in_turn AS (PARTITION BY order_id ORDER BY batch_no)
)
SELECT order_id, order_month, order_date, amount, status,
       count(*) FILTER (moved) OVER (PARTITION BY order_id) AS n_moves
FROM steps
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no DESC) = 1
