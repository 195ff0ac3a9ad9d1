-- Claim count and denial rate per customer name.
WITH {published}
SELECT customer_name, CAST(count(*) AS BIGINT) AS claim_count,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS BIGINT) AS denied_claims,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS DOUBLE) / count(*) AS denial_rate
FROM fact GROUP BY customer_name
