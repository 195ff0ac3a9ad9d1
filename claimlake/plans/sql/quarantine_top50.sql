-- Top 50 heats and production groups among quarantine candidates.
WITH {published}, p AS (
  SELECT heat_no, line, grade, coating, failure_mode_code, count(*) AS claim_count, sum(claimed_tonnage) AS t,
         sum(claimed_amount) AS a,
         count(*) > 1 OR count(*) FILTER (WHERE verdict = 'PEND' OR coalesce(fraud_risk_flag, false)) > 0 AS q
  FROM fact GROUP BY CAST(date_trunc('month', claim_date) AS DATE), failure_mode_code, defect_description, process_step, line, grade, coating, heat_no
), g AS (
  SELECT heat_no, line, grade, coating, failure_mode_code, CAST(sum(claim_count) AS BIGINT) AS recurrence,
         CAST(sum(t) AS DECIMAL(22, 3)) AS affected_tonnage, CAST(sum(a) AS DECIMAL(28, 2)) AS affected_claimed_amount
  FROM p WHERE q GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY recurrence DESC, heat_no NULLS FIRST, line NULLS FIRST, grade NULLS FIRST,
                               coating NULLS FIRST, failure_mode_code NULLS FIRST) AS INTEGER) AS rank_no, *
FROM g ORDER BY rank_no LIMIT 50
