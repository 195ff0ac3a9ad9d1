-- Round-robin sample of 100 claims over the dispositions of their smallest FINAL adjudication.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
    FROM adjudication_changes WHERE _change_type <> 'update_preimage'
  ) t WHERE rn = 1 AND _change_type <> 'delete'
),
per_claim AS (
  SELECT claim_id, coalesce(disposition, 'UNKNOWN') AS stratum FROM (
    SELECT claim_id, disposition, row_number() OVER (PARTITION BY claim_id ORDER BY adjudication_id) AS k
    FROM cur WHERE decision_status = 'FINAL' AND claim_id IS NOT NULL
  ) x WHERE k = 1
),
numbered AS (
  SELECT claim_id, stratum,
         row_number() OVER (PARTITION BY stratum ORDER BY sha256(claim_id), claim_id) AS num
  FROM per_claim
)
SELECT CAST(row_number() OVER (ORDER BY num, stratum) AS INTEGER) AS sample_rank, claim_id, stratum
FROM numbered
ORDER BY num, stratum
LIMIT 100
