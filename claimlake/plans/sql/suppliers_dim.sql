-- One supplier row per id: first by name then type, NULLs first.
SELECT supplier_id, supplier_name, supplier_type FROM (
  SELECT *, row_number() OVER (PARTITION BY supplier_id
    ORDER BY supplier_name ASC NULLS FIRST, supplier_type ASC NULLS FIRST) AS rn
  FROM suppliers
) t WHERE rn = 1
