-- Current adjudications counted per decision status.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
    FROM adjudication_changes WHERE _change_type <> 'update_preimage'
  ) t WHERE rn = 1 AND _change_type <> 'delete'
)
SELECT decision_status, CAST(count(*) AS BIGINT) AS n FROM cur GROUP BY decision_status
