-- Fraud and graph-risk incidence per cluster, customer and heat.
WITH {published}, f AS (
  SELECT *, coalesce(fraud_cluster_id, graph_cluster_id, 'UNCLUSTERED') AS cluster_id,
         coalesce(fraud_risk_flag, false) OR coalesce(customer_heat_risky, false) OR fraud_cluster_id IS NOT NULL AS risky
  FROM fact
)
SELECT cluster_id, customer_id, customer_name, heat_no,
       CAST(count(*) AS BIGINT) AS claim_count,
       CAST(count(*) FILTER (WHERE risky) AS BIGINT) AS risky_claim_count,
       CAST(sum(CASE WHEN risky THEN claimed_amount ELSE 0 END) AS DECIMAL(28, 2)) AS risky_claimed_amount,
       CAST(count(*) FILTER (WHERE verdict = 'PEND') AS DOUBLE) / count(*) AS pend_rate,
       max(customer_heat_risk_score) AS customer_heat_risk_score
FROM f GROUP BY cluster_id, customer_id, customer_name, heat_no
