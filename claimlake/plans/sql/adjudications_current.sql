-- Typed current adjudications.
WITH {published}
SELECT adjudication_id, claim_id, verdict, recommended_verdict, disposition, recommended_disposition, claimed_amount,
       approved_amount, covered_tonnage, freight_covered, supplier_attributable, recovery_supplier_id,
       defect_failure_mode_code, override_flag, decision_status, rationale, cited_list AS cited_clause_ids, finalized_at,
       duplicate_of_claim_id, fraud_cluster_id, decided_by, override_reason, confidence, idempotency_key,
       decision_record_version, recommended_at, data_provenance
FROM adj_cur
