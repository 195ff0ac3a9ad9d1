-- Daily quality mart over the fact.
WITH {published}
SELECT claim_date, claim_type, region, product, verdict, disposition,
       CAST(count(*) AS BIGINT) AS claim_throughput,
       CAST(count(*) FILTER (WHERE verdict = 'APPROVE') AS BIGINT) AS approval_count,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS BIGINT) AS denial_count,
       CAST(count(*) FILTER (WHERE verdict = 'PEND') AS BIGINT) AS pend_count,
       CAST(count(*) FILTER (WHERE verdict = 'APPROVE') AS DOUBLE) / count(*) AS approval_rate,
       CAST(count(*) FILTER (WHERE verdict = 'DENY') AS DOUBLE) / count(*) AS denial_rate,
       CAST(count(*) FILTER (WHERE verdict = 'PEND') AS DOUBLE) / count(*) AS pend_rate,
       CAST(sum(claimed_amount) AS DECIMAL(28, 2)) AS claimed_amount,
       CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS approved_amount,
       CAST(sum(CASE WHEN verdict = 'DENY' AND claim_type = 'material_nonconformance' AND coalesce(material_in_spec, true)
                     THEN claimed_amount ELSE 0 END) AS DECIMAL(28, 2)) AS in_spec_denial_amount,
       CAST(sum(CASE WHEN verdict = 'DENY' AND claim_type = 'coating_warranty' AND NOT coalesce(warranty_covered, false)
                     THEN claimed_amount ELSE 0 END) AS DECIMAL(28, 2)) AS warranty_exclusion_denial_amount,
       CAST(sum(CASE WHEN duplicate_flag THEN claimed_amount ELSE 0 END) AS DECIMAL(28, 2)) AS duplicate_blocked_amount,
       CAST(sum(CASE WHEN verdict = 'APPROVE' AND approved_amount < claimed_amount THEN claimed_amount - approved_amount ELSE 0 END)
            AS DECIMAL(28, 2)) AS over_claim_reduction_amount,
       avg(cycle_time_days) AS average_cycle_time_days
FROM fact
GROUP BY claim_date, claim_type, region, product, verdict, disposition
