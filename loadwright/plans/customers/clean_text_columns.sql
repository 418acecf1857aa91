SELECT customer_id,
       coalesce(trim(customer_name, ' '), lower(trim(email, ' '))) AS customer_name,
       lower(trim(email, ' ')) AS email,
       coalesce(upper(trim(segment, ' ')), 'UNKNOWN') AS segment
FROM customer_master
