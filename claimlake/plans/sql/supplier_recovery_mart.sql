-- Supplier-attributable value by recovery supplier, product and line.
WITH {published}
SELECT recovery_supplier_id AS supplier_id, recovery_supplier_name AS supplier, recovery_supplier_type AS supplier_type,
       product, line, CAST(count(*) AS BIGINT) AS supplier_attributable_count,
       CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS supplier_attributable_amount,
       CAST(sum(claimed_amount) AS DECIMAL(28, 2)) AS supplier_attributable_claimed_amount
FROM fact WHERE supplier_attributable GROUP BY ALL
