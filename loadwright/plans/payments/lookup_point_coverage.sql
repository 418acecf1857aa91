SELECT currency,
       count(DISTINCT row_id) AS rows_in,
       count(*) AS rows_out,
       count(*) - count(rate) AS rows_defaulted,
       sum(CAST(amount AS DOUBLE) * coalesce(rate, 1.0)) AS converted_total
FROM (SELECT row_number() OVER () AS row_id, * FROM payments) LEFT JOIN rates ON ccy = currency
GROUP BY currency
