-- Recommendation and final-decision agreement by model, prompt, schema and claim type.
WITH {published}, f AS (
  SELECT *, coalesce(agent_recommended_verdict, recommended_verdict) AS rec FROM fact
)
SELECT coalesce(agent_model_name, 'historical') AS model_name, coalesce(prompt_version, 'historical') AS prompt_version,
       coalesce(schema_version, 'historical') AS schema_version, claim_type,
       CAST(count(*) AS BIGINT) AS adjudication_count,
       CAST(count(*) FILTER (WHERE coalesce(rec = verdict, false)) AS BIGINT) AS verdict_agreement_count,
       CAST(count(*) FILTER (WHERE coalesce(rec = verdict, false)) AS DOUBLE) / count(*) AS verdict_agreement_rate,
       CAST(count(*) FILTER (WHERE coalesce(override_flag, false) OR coalesce(rec <> verdict, false)) AS DOUBLE) / count(*) AS override_rate,
       CAST(count(*) FILTER (WHERE coalesce(coalesce(agent_recommended_disposition, recommended_disposition, disposition) = disposition, false)) AS DOUBLE)
         / count(*) AS disposition_agreement_rate,
       CAST(avg(abs(coalesce(agent_recommended_amount, approved_amount) - approved_amount)) AS DECIMAL(23, 6)) AS average_amount_delta
FROM f GROUP BY ALL
