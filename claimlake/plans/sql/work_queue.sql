-- First page of the reviewer work queue.
WITH {published}
SELECT CAST(row_number() OVER (ORDER BY a.recommended_at DESC NULLS LAST, a.adjudication_id) AS BIGINT) AS queue_position,
       a.adjudication_id, a.claim_id, c.customer_id, c.claim_type, c.claim_date, a.recommended_verdict,
       a.recommended_disposition, a.approved_amount, a.claimed_amount, a.confidence, a.recommended_at,
       r.high_risk, r2.risk_reason
FROM adj_cur a
JOIN claims_cur c ON a.claim_id = c.claim_id
LEFT JOIN coils_ship h ON c.coil_id = h.coil_id
LEFT JOIN risk r ON c.customer_id = r.customer_id AND h.heat_no = r.heat_no
LEFT JOIN (
  SELECT p.customer_id, s.heat_no,
         CASE WHEN s.risk_score >= 0.75 AND s.cluster_size >= 3 THEN
           printf('Fraud cluster: %d %s from %d %s on heat %s (concentration %s).', s.cluster_size,
                  CASE WHEN s.cluster_size = 1 THEN 'claim' ELSE 'claims' END, s.n_customers,
                  CASE WHEN s.n_customers = 1 THEN 'customer' ELSE 'customers' END, s.heat_no,
                  printf('%.2f', 1.0 - CAST(s.n_customers AS DOUBLE) / CAST(s.cluster_size AS DOUBLE)))
         END AS risk_reason
  FROM (SELECT DISTINCT customer_id, heat_no FROM risk_members WHERE customer_id IS NOT NULL) p
  JOIN (SELECT *, least(1.0, CAST(round(CAST(3 * (cluster_size - n_customers) AS DECIMAL(38, 18)) / (2 * cluster_size), 4) AS DOUBLE)) AS risk_score
        FROM risk_clusters) s USING (heat_no)
) r2 ON c.customer_id = r2.customer_id AND h.heat_no = r2.heat_no
WHERE a.decision_status = 'RECOMMENDED'
  AND a.claim_id NOT IN (SELECT claim_id FROM adj_cur WHERE decision_status IN ('FINAL', 'REVIEWED') AND claim_id IS NOT NULL)
ORDER BY queue_position LIMIT 50
