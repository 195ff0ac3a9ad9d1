-- Five decision-record counts over distinct insert rows.
WITH ins AS (SELECT DISTINCT * FROM decision_records WHERE _change_type = 'insert'),
j AS (
  SELECT *, CAST(json_extract_string(CASE WHEN json_valid(settlement) THEN settlement END, '$.approved_amount') AS DECIMAL(20, 4)) AS settle,
         CAST(json_extract_string(CASE WHEN json_valid(conformance) THEN conformance END, '$.conforms') AS BOOLEAN) AS conforms,
         CAST(json_extract_string(CASE WHEN json_valid(coverage) THEN coverage END, '$.covered') AS BOOLEAN) AS covered
  FROM ins
)
SELECT 'duplicate_decision_record' AS check_name,
       CAST((SELECT count(*) FROM (SELECT 1 FROM ins GROUP BY adjudication_id, record_version HAVING count(*) > 1) x) AS BIGINT) AS n
UNION ALL SELECT 'approved_amount_not_deterministic', CAST(count(*) FILTER (WHERE coalesce(approved_amount < 0
    OR (recommended_verdict = 'APPROVE' AND abs(approved_amount - settle) > 0.005)
    OR (recommended_verdict <> 'APPROVE' AND approved_amount <> 0), false)) AS BIGINT) FROM j
UNION ALL SELECT 'duplicate_recommended_for_payment', CAST(count(*) FILTER (WHERE coalesce(duplicate_flag AND (recommended_verdict <> 'DENY'
    OR recommended_disposition <> 'DUPLICATE' OR approved_amount <> 0), false)) AS BIGINT) FROM j
UNION ALL SELECT 'inspec_material_approved', CAST(count(*) FILTER (WHERE claim_type = 'material_nonconformance' AND conforms IS TRUE
    AND recommended_verdict = 'APPROVE') AS BIGINT) FROM j
UNION ALL SELECT 'uncovered_warranty_approved', CAST(count(*) FILTER (WHERE claim_type = 'coating_warranty' AND covered IS FALSE
    AND recommended_verdict = 'APPROVE') AS BIGINT) FROM j
