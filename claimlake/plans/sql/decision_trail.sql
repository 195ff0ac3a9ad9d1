-- Every decision-record version with the verdict of the version below it.
WITH r AS (SELECT DISTINCT ON (adjudication_id, record_version) * FROM decision_records WHERE _change_type = 'insert')
SELECT adjudication_id, record_version, recommended_verdict, recommended_disposition,
       CAST(approved_amount AS DECIMAL(18, 2)) AS approved_amount, decided_by, override_reason, created_at,
       lag(recommended_verdict) OVER (PARTITION BY adjudication_id ORDER BY record_version) AS prior_verdict
FROM r
