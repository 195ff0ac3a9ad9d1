-- Smallest baseline claim per outcome label pattern.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
    FROM adjudication_changes WHERE _change_type <> 'update_preimage'
  ) t WHERE rn = 1 AND _change_type <> 'delete'
),
labelled AS (
  SELECT claim_id,
         CASE WHEN disposition = 'DUPLICATE' THEN 'duplicate'
              WHEN fraud_cluster_id IS NOT NULL THEN 'fraud_cluster'
              WHEN coalesce(supplier_attributable, false) THEN 'supplier_attributable'
              WHEN disposition = 'REWORK' THEN 'over_claim'
              WHEN verdict = 'DENY' THEN 'denied'
              WHEN verdict = 'APPROVE' THEN 'clean' END AS pattern
  FROM cur WHERE data_provenance = 'synthetic_reference_baseline'
)
SELECT pattern, min(claim_id) AS claim_id FROM labelled WHERE pattern IS NOT NULL GROUP BY pattern
