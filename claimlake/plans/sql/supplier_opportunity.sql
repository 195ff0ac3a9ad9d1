-- Recoverable value per supplier name, unnamed pooled as Unassigned.
WITH {published}
SELECT CASE WHEN recovery_supplier_name IS NULL OR recovery_supplier_name = '' THEN 'Unassigned' ELSE recovery_supplier_name END AS supplier,
       CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS supplier_attributable_amount, CAST(count(*) AS BIGINT) AS claim_count
FROM fact WHERE supplier_attributable GROUP BY 1
