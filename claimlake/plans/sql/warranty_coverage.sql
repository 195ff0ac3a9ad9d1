-- Warranty coverage, exclusions and proration of coating-warranty claims.
WITH {published}
SELECT claim_id, CAST(elapsed_months AS INTEGER) AS elapsed_months, len(exclusions_hit) = 0 AS covered, exclusions_hit,
       CAST(proration_factor AS DOUBLE) AS proration_factor
FROM cov
