-- Worker action per submitted claim from the flags of its current adjudications.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
    FROM adjudication_changes WHERE _change_type <> 'update_preimage'
  ) t WHERE rn = 1 AND _change_type <> 'delete'
),
flags AS (
  SELECT claim_id,
         bool_or(coalesce(decision_status IN ('FINAL', 'REVIEWED'), false)) AS has_final,
         bool_or(coalesce(data_provenance = 'agent_recommendation', false)) AS has_agent_row
  FROM cur GROUP BY claim_id
),
submitted AS (SELECT DISTINCT claim_id FROM claim_changes WHERE _change_type = 'insert')
SELECT s.claim_id,
       coalesce(f.has_final, false) AS has_final,
       coalesce(f.has_agent_row, false) AS has_agent_row,
       CASE WHEN coalesce(f.has_final, false) THEN 'skip_already_final'
            WHEN coalesce(f.has_agent_row, false) THEN 'skip_already_adjudicated'
            ELSE 'adjudicate' END AS action
FROM submitted s LEFT JOIN flags f USING (claim_id)
