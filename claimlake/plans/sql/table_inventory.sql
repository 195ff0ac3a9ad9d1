-- Row counts of raw and published tables.
WITH {published}
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS n FROM customers
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
UNION ALL SELECT 'defect_codes', count(*) FROM defect_codes
UNION ALL SELECT 'policy_documents', count(*) FROM policy_documents
UNION ALL SELECT 'heats_coils', count(*) FROM heats_coils
UNION ALL SELECT 'mill_test_certs', count(*) FROM mill_test_certs
UNION ALL SELECT 'claim_changes', count(*) FROM claim_changes
UNION ALL SELECT 'adjudication_changes', count(*) FROM adjudication_changes
UNION ALL SELECT 'decision_records', count(*) FROM decision_records
UNION ALL SELECT 'outbox', count(*) FROM outbox
UNION ALL SELECT 'candidate_runs', count(*) FROM candidate_runs
UNION ALL SELECT 'finalize_requests', count(*) FROM finalize_requests
UNION ALL SELECT 'claims_current', count(*) FROM claims_cur
UNION ALL SELECT 'adjudications_current', count(*) FROM adj_cur
UNION ALL SELECT 'coils_latest_by_ship', count(*) FROM coils_ship
UNION ALL SELECT 'adjudication_fact', count(*) FROM fact
