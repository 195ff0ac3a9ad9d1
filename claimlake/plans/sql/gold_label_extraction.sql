-- Final human-era adjudications with the claim version valid when decided.
WITH {published}
SELECT adjudication_id, claim_id, claim_type, claim_date, verdict, disposition, approved_amount, cited_clause_ids, duplicate_of_claim_id
FROM gold
