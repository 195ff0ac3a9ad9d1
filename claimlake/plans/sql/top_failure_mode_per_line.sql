-- Costliest failure modes per line, grade and coating, ties kept.
WITH {published}, a AS (
  SELECT line, grade, coating, failure_mode_code, CAST(count(*) AS BIGINT) AS claims,
         CAST(sum(claimed_amount) AS DECIMAL(28, 2)) AS claimed_value
  FROM fact GROUP BY ALL
)
SELECT line, grade, coating, failure_mode_code, claims, claimed_value FROM (
  SELECT *, rank() OVER (PARTITION BY line, grade, coating ORDER BY claimed_value DESC NULLS LAST) AS r FROM a
) t WHERE r = 1
