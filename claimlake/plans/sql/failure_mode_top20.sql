-- Top 20 failure modes by line, grade and coating.
WITH {published}, p AS (
  SELECT failure_mode_code, defect_description, line, grade, coating, CAST(count(*) AS BIGINT) AS claim_count,
         sum(claimed_tonnage) AS t, sum(claimed_amount) AS a
  FROM fact GROUP BY CAST(date_trunc('month', claim_date) AS DATE), failure_mode_code, defect_description, process_step, line, grade, coating, heat_no
), g AS (
  SELECT failure_mode_code, defect_description, line, grade, coating, CAST(sum(claim_count) AS BIGINT) AS claims,
         CAST(sum(t) AS DECIMAL(22, 3)) AS affected_tonnage, CAST(sum(a) AS DECIMAL(28, 2)) AS affected_claimed_amount
  FROM p GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY claims DESC, failure_mode_code NULLS FIRST, defect_description NULLS FIRST,
                               line NULLS FIRST, grade NULLS FIRST, coating NULLS FIRST) AS INTEGER) AS rank_no, *
FROM g ORDER BY rank_no LIMIT 20
