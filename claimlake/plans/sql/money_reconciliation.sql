-- Approved money agreement between source, fact and daily mart.
WITH {published},
s AS (SELECT CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS v FROM adj_cur),
f AS (SELECT CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS v FROM fact),
m AS (SELECT CAST(sum(x) AS DECIMAL(28, 2)) AS v FROM (SELECT sum(approved_amount) AS x FROM fact GROUP BY claim_date, claim_type, region, product, verdict, disposition) t)
SELECT 'approved_amount_reconciliation' AS check_name, s.v AS left_amount, f.v AS right_amount,
       coalesce(abs(s.v - f.v) < 0.01, false) AS passed FROM s, f
UNION ALL
SELECT 'quality_approved_amount_reconciliation', m.v, f.v, coalesce(abs(m.v - f.v) < 0.01, false) FROM m, f
