-- First-release gate: the challenger's safety metrics must be exactly 1.
WITH {published},
names AS (SELECT * FROM (VALUES ('no_payable_duplicate'), ('amount_matches_gold'), ('citations_subset'),
          ('verdict_match'), ('disposition_match')) t(metric)),
v AS (
  SELECT n.metric, max(s.mean_value) FILTER (WHERE s.candidate = 'agent_challenger') AS value
  FROM names n LEFT JOIN summary s ON n.metric = s.metric GROUP BY n.metric
),
r AS (SELECT metric, value, coalesce(NOT (isnan(value) OR isinf(value) OR value < 0 OR value > 1) AND value = 1.0, false) AS passed FROM v)
SELECT * FROM r
UNION ALL SELECT 'overall', CAST(NULL AS DOUBLE), bool_and(passed) FROM r
