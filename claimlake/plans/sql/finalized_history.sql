-- First page of final adjudications, newest first.
WITH {published}
SELECT CAST(row_number() OVER (ORDER BY a.finalized_at DESC NULLS LAST, a.adjudication_id) AS BIGINT) AS position,
       a.adjudication_id, a.claim_id, c.customer_id, a.verdict, a.disposition, a.approved_amount, a.decided_by, a.finalized_at
FROM adj_cur a JOIN claims_cur c ON a.claim_id = c.claim_id
WHERE a.decision_status = 'FINAL'
ORDER BY position LIMIT 50
