-- Version-1 recommendations checked against the rules' decisions.
WITH {published},
rec AS (
  SELECT adjudication_id, claim_id, recommended_verdict, recommended_disposition, CAST(approved_amount AS DECIMAL(18, 2)) AS amt
  FROM (SELECT DISTINCT ON (adjudication_id, record_version) * FROM decision_records WHERE _change_type = 'insert') d
  WHERE record_version = 1
),
j AS (
  SELECT r.*, b.verdict AS rv, b.disposition AS rd, b.approved_amount AS ra,
         CASE WHEN r.recommended_verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE r.recommended_verdict END AS recv,
         CASE WHEN b.verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE b.verdict END AS rulev
  FROM rec r JOIN batch b ON r.claim_id = b.claim_id WHERE b.verdict IS NOT NULL
),
v AS (
  SELECT *, list_filter([
      CASE WHEN coalesce(rd = 'DUPLICATE' AND NOT (recv = 'DENY' AND recommended_disposition = 'DUPLICATE'), false) THEN 'duplicate_must_be_deny_duplicate' END,
      CASE WHEN coalesce(recv = 'APPROVE' AND rulev = 'DENY', false) THEN 'cannot_approve_ineligible_claim' END,
      CASE WHEN coalesce(recv = 'DENY' AND rulev = 'APPROVE', false) THEN 'cannot_deny_eligible_claim' END,
      CASE WHEN coalesce(recv = 'APPROVE' AND NOT coalesce(recommended_disposition IN ('CREDIT', 'REWORK', 'REPLACEMENT'), false), false) THEN 'invalid_approve_disposition' END,
      CASE WHEN coalesce(recv = 'APPROVE' AND rulev = 'APPROVE' AND abs(amt - ra) > 0.005, false) THEN 'settlement_estimate_overridden' END
    ], lambda x: x IS NOT NULL) AS violations
  FROM j
)
SELECT adjudication_id, claim_id, violations, len(violations) = 0 AS agrees,
       CASE WHEN len(violations) > 0 THEN rv ELSE recommended_verdict END AS corrected_verdict,
       CASE WHEN len(violations) > 0 THEN rd ELSE recommended_disposition END AS corrected_disposition,
       CASE WHEN len(violations) > 0 THEN ra ELSE amt END AS corrected_amount
FROM v
