SELECT tx_id, ref_no, customer_id AS owner_id, customer_name AS owner_name
FROM (SELECT DISTINCT tx_id, ref_no FROM payments)
LEFT JOIN customer_master ON min_ref_no <= ref_no AND ref_no < max_ref_no
