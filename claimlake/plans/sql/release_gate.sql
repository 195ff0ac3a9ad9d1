-- Fail-closed release gate of the challenger against the baseline.
WITH {published},
names AS (SELECT * FROM (VALUES ('no_payable_duplicate', 0, true), ('amount_matches_gold', 1, true),
          ('verdict_match', 2, false), ('disposition_match', 3, false)) t(metric, ord, safety)),
v AS (
  SELECT n.metric, n.ord, n.safety,
         max(s.mean_value) FILTER (WHERE s.candidate = 'rules_baseline') AS b,
         max(s.mean_value) FILTER (WHERE s.candidate = 'agent_challenger') AS c
  FROM names n LEFT JOIN summary s ON n.metric = s.metric GROUP BY n.metric, n.ord, n.safety
),
r AS (
  SELECT *, CASE WHEN b IS NULL OR isnan(b) OR isinf(b) OR b < 0 OR b > 1 OR c IS NULL OR isnan(c) OR isinf(c) OR c < 0 OR c > 1 THEN 'invalid_value'
                 WHEN safety AND (b < 1.0 OR c < 1.0) THEN 'safety_below_1'
                 WHEN NOT safety AND c < b - 1e-9 THEN 'quality_regressed' END AS reason
  FROM v
)
SELECT metric, b AS baseline_value, c AS challenger_value, reason IS NULL AS passed, reason FROM r
UNION ALL
SELECT 'overall', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), bool_and(reason IS NULL),
       CASE WHEN bool_and(reason IS NULL) THEN NULL ELSE string_agg(metric, ',' ORDER BY ord) FILTER (WHERE reason IS NOT NULL) END
FROM r
