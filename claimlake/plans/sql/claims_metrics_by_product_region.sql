-- Metric layer at the product and region grain.
WITH {published}
SELECT product, region,
       CAST(count(*) AS BIGINT) AS claim_count,
       CAST(count(*) FILTER (WHERE verdict = 'APPROVE') AS BIGINT) AS approved_claims,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS BIGINT) AS denied_claims,
       CAST(count(*) FILTER (WHERE verdict = 'PEND') AS BIGINT) AS pending_claims,
       CAST(count(*) FILTER (WHERE verdict = 'APPROVE') AS DOUBLE) / count(*) AS approval_rate,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS DOUBLE) / count(*) AS denial_rate,
       CAST(count(*) FILTER (WHERE verdict = 'PEND') AS DOUBLE) / count(*) AS pend_rate,
       CAST(sum(claimed_amount) AS DECIMAL(28, 2)) AS claimed_amount,
       CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS approved_amount,
       CAST(sum(claimed_amount) FILTER (WHERE verdict = 'DENY') AS DECIMAL(28, 2)) AS blocked_amount,
       CAST(sum(claimed_amount) FILTER (WHERE verdict = 'DENY' AND claim_type = 'material_nonconformance' AND coalesce(material_in_spec, true))
            AS DECIMAL(28, 2)) AS in_spec_denial_amount,
       CAST(sum(claimed_amount) FILTER (WHERE verdict = 'DENY' AND claim_type = 'coating_warranty' AND NOT coalesce(warranty_covered, false))
            AS DECIMAL(28, 2)) AS warranty_exclusion_denial_amount,
       CAST(sum(claimed_amount) FILTER (WHERE duplicate_flag) AS DECIMAL(28, 2)) AS duplicate_blocked_amount,
       CAST(sum(claimed_amount - approved_amount) FILTER (WHERE verdict = 'APPROVE' AND approved_amount < claimed_amount)
            AS DECIMAL(28, 2)) AS over_claim_reduction_amount
FROM fact GROUP BY product, region
