-- The fact as a non-privileged reader sees it.
WITH {published}
SELECT adjudication_id, claim_id,
       CASE WHEN customer_id IS NULL THEN NULL ELSE 'REDACTED-' || sha256(customer_id) END AS customer_id,
       CASE WHEN customer_name IS NULL THEN NULL ELSE 'REDACTED-' || sha256(customer_name) END AS customer_name,
       verdict, CAST(NULL AS DECIMAL(18, 2)) AS claimed_amount, CAST(NULL AS DECIMAL(18, 2)) AS approved_amount
FROM fact
