-- Citation and authority-hash coverage of decision records.
WITH {published}
SELECT agent_model_name AS model_name, prompt_version, claim_type,
       CAST(count(*) AS BIGINT) AS decision_record_count,
       CAST(count(*) FILTER (WHERE coalesce(len(cited_clause_ids), 0) > 0) AS DOUBLE) / count(*) AS citation_coverage,
       avg(coalesce(len(cited_clause_ids), 0)) AS average_citation_count,
       CAST(count(*) FILTER (WHERE authorities_source_sha256 IS NOT NULL AND authorities_source_sha256 <> '') AS DOUBLE) / count(*)
         AS authoritative_hash_coverage
FROM fact WHERE decision_record_version IS NOT NULL
GROUP BY ALL
