-- Monthly failure-mode recurrence with the quarantine flag.
WITH {published}
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS period, failure_mode_code, defect_description, process_step,
       line, grade, coating, heat_no,
       CAST(count(*) AS BIGINT) AS claim_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS affected_customers,
       CAST(sum(claimed_tonnage) AS DECIMAL(22, 3)) AS affected_tonnage,
       CAST(sum(claimed_amount) AS DECIMAL(28, 2)) AS affected_claimed_amount,
       CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS affected_approved_amount,
       count(*) > 1 OR count(*) FILTER (WHERE verdict = 'PEND' OR coalesce(fraud_risk_flag, false)) > 0 AS quarantine_candidate
FROM fact
GROUP BY ALL
