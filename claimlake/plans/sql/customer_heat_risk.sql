-- Heat-cluster fraud risk per (customer, heat) over current claims and the latest coil files.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _sort_by DESC) AS rn
    FROM claim_changes WHERE _change_type <> 'update_preimage'
  ) t WHERE rn = 1 AND _change_type <> 'delete'
),
coil AS (
  SELECT coil_id, heat_no FROM (
    SELECT *, row_number() OVER (PARTITION BY coil_id ORDER BY _file_modified_at DESC, _source_file DESC, heat_no DESC NULLS LAST) AS rn
    FROM heats_coils
  ) t WHERE rn = 1
),
m AS (
  SELECT c.claim_id, c.customer_id, k.heat_no FROM cur c JOIN coil k ON c.coil_id = k.coil_id
  WHERE k.heat_no IS NOT NULL
),
cl AS (
  SELECT heat_no, min(claim_id) AS cluster_id, CAST(count(*) AS INTEGER) AS cluster_size,
         CAST(count(DISTINCT customer_id) AS INTEGER) AS n_customers,
         CAST(count(DISTINCT heat_no) AS INTEGER) AS distinct_heats_in_cluster
  FROM m GROUP BY heat_no
),
s AS (
  SELECT *, least(1.0, CAST(round(CAST(3 * (cluster_size - n_customers) AS DECIMAL(38, 18)) / (2 * cluster_size), 4) AS DOUBLE)) AS risk_score
  FROM cl
)
SELECT p.customer_id, s.heat_no, s.cluster_id, s.cluster_size, s.n_customers, s.distinct_heats_in_cluster,
       s.n_customers < s.cluster_size AS repeat_customers, s.risk_score,
       s.risk_score >= 0.75 AND s.cluster_size >= 3 AS high_risk,
       CASE WHEN s.risk_score >= 0.75 AND s.cluster_size >= 3 THEN
         printf('Fraud cluster: %d %s from %d %s on heat %s (concentration %s).',
                s.cluster_size, CASE WHEN s.cluster_size = 1 THEN 'claim' ELSE 'claims' END,
                s.n_customers, CASE WHEN s.n_customers = 1 THEN 'customer' ELSE 'customers' END,
                s.heat_no, printf('%.2f', 1.0 - CAST(s.n_customers AS DOUBLE) / CAST(s.cluster_size AS DOUBLE)))
       END AS risk_reason
FROM (SELECT DISTINCT customer_id, heat_no FROM m WHERE customer_id IS NOT NULL) p JOIN s USING (heat_no)
