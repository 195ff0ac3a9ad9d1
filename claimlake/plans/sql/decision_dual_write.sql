-- Rules adjudications to write for claims without an agent adjudication.
WITH {published}
SELECT 'ADJ-' || upper(substr(sha256(b.claim_id || '|agent'), 1, 20)) AS adjudication_id, b.claim_id,
       CASE WHEN b.verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE b.verdict END AS verdict, b.disposition, b.approved_amount,
       'RECOMMENDED' AS decision_status
FROM batch b
WHERE b.verdict IS NOT NULL
  AND b.claim_id NOT IN (SELECT claim_id FROM adj_cur WHERE data_provenance = 'agent_recommendation' AND claim_id IS NOT NULL)
