-- Claims, customers and heats per labelled fraud ring.
WITH {published}
SELECT a.fraud_cluster_id, CAST(count(DISTINCT a.claim_id) AS BIGINT) AS claims,
       CAST(count(DISTINCT c.customer_id) AS BIGINT) AS customers, CAST(count(DISTINCT h.heat_no) AS BIGINT) AS heats
FROM adj_cur a JOIN claims_cur c ON a.claim_id = c.claim_id JOIN coils_ship h ON c.coil_id = h.coil_id
WHERE a.fraud_cluster_id IS NOT NULL GROUP BY a.fraud_cluster_id
