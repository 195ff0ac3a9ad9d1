-- Case rows routed from parseable adjudicated events, one per case id.
WITH ev AS (
  SELECT event_id, created_at, payload FROM outbox
  WHERE event_type = 'claim.adjudicated' AND json_valid(payload) AND regexp_matches(payload, '\}\s*$')
),
p AS (
  SELECT event_id, created_at, json_extract_string(payload, '$.claim_id') AS claim_id,
         json_extract_string(payload, '$.verdict') AS verdict,
         CAST(json_extract_string(payload, '$.approved_amount') AS DECIMAL(18, 2)) AS amount,
         CAST(json_extract_string(payload, '$.supplier_attributable') AS BOOLEAN) AS attributable,
         json_extract_string(payload, '$.recovery_supplier_id') AS supplier
  FROM ev
),
cases AS (
  SELECT 'STL-' || claim_id AS case_id, 'settlement' AS case_type, claim_id, 'PENDING_PAYMENT' AS status, amount,
         CAST(NULL AS VARCHAR) AS supplier_id, created_at, event_id FROM p WHERE claim_id IS NOT NULL AND verdict = 'APPROVE'
  UNION ALL
  SELECT 'INV-' || claim_id, 'investigation', claim_id, 'OPEN', CAST(NULL AS DECIMAL(18, 2)), NULL, created_at, event_id
  FROM p WHERE claim_id IS NOT NULL AND verdict = 'PEND'
  UNION ALL
  SELECT 'SRC-' || claim_id, 'supplier_recovery', claim_id, 'OPEN', amount, supplier, created_at, event_id
  FROM p WHERE claim_id IS NOT NULL AND coalesce(attributable, false) AND supplier IS NOT NULL
)
SELECT case_id, case_type, claim_id, status, amount, supplier_id FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY
           CASE WHEN case_type = 'settlement' THEN created_at END DESC NULLS LAST,
           CASE WHEN case_type = 'settlement' THEN event_id END DESC NULLS LAST,
           created_at, event_id) AS rn
  FROM cases
) t WHERE rn = 1
