-- Unweighted mean of the daily groups' average cycle times.
WITH {published}, d AS (
  SELECT avg(cycle_time_days) AS a FROM fact GROUP BY claim_date, claim_type, region, product, verdict, disposition
)
SELECT avg(a) AS average_cycle_time_days FROM d
