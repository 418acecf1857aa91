WITH staff AS (
    SELECT DISTINCT emp_id, gross_sal FROM employees
)
SELECT '[)' AS bounds, emp_id, gross_sal, slab_min, tax_rate
FROM staff LEFT JOIN tax_slabs ON slab_min <= gross_sal AND gross_sal < slab_max
UNION ALL
SELECT '(]', emp_id, gross_sal, slab_min, tax_rate
FROM staff LEFT JOIN tax_slabs ON slab_min < gross_sal AND gross_sal <= slab_max
UNION ALL
SELECT '[]', emp_id, gross_sal, slab_min, tax_rate
FROM staff LEFT JOIN tax_slabs ON slab_min <= gross_sal AND gross_sal <= slab_max
UNION ALL
SELECT '()', emp_id, gross_sal, slab_min, tax_rate
FROM staff LEFT JOIN tax_slabs ON slab_min < gross_sal AND gross_sal < slab_max
