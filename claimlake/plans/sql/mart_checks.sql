-- Grain and reconciliation checks of the fact and daily mart.
WITH {published},
s AS (SELECT CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS v FROM adj_cur),
f AS (SELECT CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS v FROM fact),
m AS (SELECT CAST(sum(x) AS DECIMAL(28, 2)) AS v FROM (SELECT sum(approved_amount) AS x FROM fact GROUP BY claim_date, claim_type, region, product, verdict, disposition) t)
SELECT 'fact_grain_mismatch' AS check_name,
       CAST(abs((SELECT count(*) FROM fact) - (SELECT count(DISTINCT adjudication_id) FROM adj_cur)) AS BIGINT) AS n
UNION ALL SELECT 'duplicate_fact_adjudication', CAST((SELECT count(*) FROM (SELECT 1 FROM fact GROUP BY adjudication_id HAVING count(*) > 1) x) AS BIGINT)
UNION ALL SELECT 'null_fact_grain_key', CAST((SELECT count(*) FROM fact WHERE adjudication_id IS NULL) AS BIGINT)
UNION ALL SELECT 'approved_amount_reconciliation', CAST(CASE WHEN coalesce(abs(s.v - f.v) < 0.01, false) THEN 0 ELSE 1 END AS BIGINT) FROM s, f
UNION ALL SELECT 'quality_approved_amount_reconciliation', CAST(CASE WHEN coalesce(abs(m.v - f.v) < 0.01, false) THEN 0 ELSE 1 END AS BIGINT) FROM m, f
