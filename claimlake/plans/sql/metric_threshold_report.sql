-- Metric means against release thresholds.
WITH {published},
th AS (SELECT * FROM (VALUES ('verdict_match', 0.95), ('disposition_match', 0.95), ('amount_matches_gold', 0.95),
       ('no_payable_duplicate', 1.0), ('citations_subset', 1.0), ('citation_recall', 0.8), ('reciprocal_rank', 0.8)) t(metric, threshold))
SELECT s.candidate, s.metric, s.mean_value AS value, CAST(th.threshold AS DOUBLE) AS threshold,
       coalesce(NOT isnan(s.mean_value) AND s.mean_value >= th.threshold, false) AS passed
FROM summary s JOIN th ON s.metric = th.metric
