-- Top 30 cluster, customer and heat combinations by risky claimed value.
WITH {published}, f AS (
  SELECT *, coalesce(fraud_cluster_id, graph_cluster_id, 'UNCLUSTERED') AS cluster_id,
         coalesce(fraud_risk_flag, false) OR coalesce(customer_heat_risky, false) OR fraud_cluster_id IS NOT NULL AS risky
  FROM fact
), g AS (
  SELECT cluster_id, customer_name, heat_no, CAST(count(*) FILTER (WHERE risky) AS BIGINT) AS risky_claims,
         CAST(sum(CASE WHEN risky THEN claimed_amount ELSE 0 END) AS DECIMAL(28, 2)) AS risky_claimed_amount,
         max(customer_heat_risk_score) AS risk_score
  FROM f GROUP BY cluster_id, customer_name, heat_no
)
SELECT CAST(row_number() OVER (ORDER BY risky_claimed_amount DESC NULLS LAST, cluster_id NULLS FIRST,
                               customer_name NULLS FIRST, heat_no NULLS FIRST) AS INTEGER) AS rank_no, *
FROM g ORDER BY rank_no LIMIT 30
