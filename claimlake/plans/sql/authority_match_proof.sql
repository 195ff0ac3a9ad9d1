-- Recorded version-1 recommendations pay what the settlement authority computes.
WITH {published},
rec AS (
  SELECT adjudication_id, claim_id, duplicate_flag, CAST(approved_amount AS DECIMAL(18, 2)) AS amt
  FROM (SELECT DISTINCT ON (adjudication_id, record_version) * FROM decision_records WHERE _change_type = 'insert') d
  WHERE record_version = 1
)
SELECT r.adjudication_id, r.claim_id,
       coalesce(abs(r.amt - b.approved_amount) <= 0.005, false) AS amount_ok,
       coalesce(NOT r.duplicate_flag OR r.amt = 0, false) AS duplicate_unpaid,
       coalesce(abs(r.amt - b.approved_amount) <= 0.005, false) AND coalesce(NOT r.duplicate_flag OR r.amt = 0, false) AS proven
FROM rec r JOIN batch b ON r.claim_id = b.claim_id WHERE b.verdict IS NOT NULL
