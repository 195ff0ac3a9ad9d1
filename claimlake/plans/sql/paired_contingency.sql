-- Baseline against challenger on the same claims, per boolean metric.
WITH {published},
pairs AS (
  SELECT b.metric, coalesce(b.v = 1.0, false) AS bt, coalesce(c.v = 1.0, false) AS ct
  FROM scores_long b JOIN scores_long c ON b.claim_id = c.claim_id AND b.metric = c.metric
  WHERE b.candidate = 'rules_baseline' AND c.candidate = 'agent_challenger'
    AND b.metric IN ('verdict_match', 'disposition_match', 'amount_matches_gold', 'no_payable_duplicate', 'citations_subset')
),
names AS (SELECT unnest(['verdict_match', 'disposition_match', 'amount_matches_gold', 'no_payable_duplicate', 'citations_subset']) AS metric),
agg AS (
  SELECT metric, count(*) AS n_pairs, count(*) FILTER (WHERE bt AND ct) AS both_, count(*) FILTER (WHERE bt AND NOT ct) AS b_only,
         count(*) FILTER (WHERE NOT bt AND ct) AS c_only, count(*) FILTER (WHERE NOT bt AND NOT ct) AS neither,
         count(*) FILTER (WHERE ct) - count(*) FILTER (WHERE bt) AS d
  FROM pairs GROUP BY metric
)
SELECT n.metric, CAST(coalesce(n_pairs, 0) AS BIGINT) AS n_pairs, CAST(coalesce(both_, 0) AS BIGINT) AS "both",
       CAST(coalesce(b_only, 0) AS BIGINT) AS baseline_only, CAST(coalesce(c_only, 0) AS BIGINT) AS challenger_only,
       CAST(coalesce(neither, 0) AS BIGINT) AS neither, CAST(d AS DOUBLE) / nullif(n_pairs, 0) AS delta
FROM names n LEFT JOIN agg a ON n.metric = a.metric
