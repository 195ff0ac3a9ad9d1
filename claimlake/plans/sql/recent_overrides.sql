-- The 100 latest overridden finalized adjudications.
WITH {published}
SELECT CAST(row_number() OVER (ORDER BY finalized_at DESC NULLS LAST, adjudication_id DESC) AS INTEGER) AS rank_no,
       adjudication_id, claim_id, verdict, recommended_verdict, decided_by, override_reason, finalized_at
FROM adj_cur WHERE override_flag
ORDER BY finalized_at DESC NULLS LAST, adjudication_id DESC LIMIT 100
