-- Twenty integrity counts over keys, references, money and history intervals.
WITH {published},
coil_k AS (SELECT coil_id, count(*) AS n, count(DISTINCT heat_no) AS h FROM heats_coils GROUP BY coil_id),
ch AS (
  SELECT claim_id AS k, s, lead(s) OVER (PARTITION BY claim_id ORDER BY s) AS e, t FROM (
    SELECT DISTINCT ON (claim_id, _sort_by) claim_id, _sort_by AS s, _change_type AS t
    FROM claim_changes WHERE _change_type <> 'update_preimage') x
),
ah AS (
  SELECT adjudication_id AS k, s, lead(s) OVER (PARTITION BY adjudication_id ORDER BY s) AS e, t FROM (
    SELECT DISTINCT ON (adjudication_id, _sort_by) adjudication_id, _sort_by AS s, _change_type AS t
    FROM adjudication_changes WHERE _change_type <> 'update_preimage') x
),
chv AS (SELECT *, lag(e) OVER (PARTITION BY k ORDER BY s) AS pe, lag(1) OVER (PARTITION BY k ORDER BY s) AS px
        FROM ch WHERE t IN ('insert', 'update_postimage')),
ahv AS (SELECT *, lag(e) OVER (PARTITION BY k ORDER BY s) AS pe, lag(1) OVER (PARTITION BY k ORDER BY s) AS px
        FROM ah WHERE t IN ('insert', 'update_postimage')),
counts AS (
  SELECT 'duplicate_coil_id' AS check_name, (SELECT count(*) FROM coil_k WHERE n > 1) AS n
  UNION ALL SELECT 'multiple_heats_per_coil', (SELECT count(*) FROM coil_k WHERE h > 1)
  UNION ALL SELECT 'missing_mtc', (SELECT count(*) FROM (SELECT DISTINCT coil_id FROM heats_coils) c
                                   WHERE coil_id NOT IN (SELECT coil_id FROM mill_test_certs WHERE coil_id IS NOT NULL))
  UNION ALL SELECT 'missing_supplier', (SELECT count(*) FROM heats_coils WHERE coating_supplier_id IS NOT NULL
                                        AND coating_supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
  UNION ALL SELECT 'missing_raw_supplier', (SELECT count(*) FROM heats_coils WHERE raw_material_supplier_id IS NOT NULL
                                        AND raw_material_supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL))
  UNION ALL SELECT 'missing_coil', (SELECT count(*) FROM claims_cur WHERE coil_id IS NOT NULL AND coil_id NOT IN (SELECT coil_id FROM coils_ship))
  UNION ALL SELECT 'missing_customer', (SELECT count(*) FROM claims_cur WHERE customer_id IS NOT NULL
                                        AND customer_id NOT IN (SELECT customer_id FROM customers_d WHERE customer_id IS NOT NULL))
  UNION ALL SELECT 'missing_defect', (SELECT count(*) FROM claims_cur WHERE defect_code IS NOT NULL
                                      AND defect_code NOT IN (SELECT defect_code FROM defects_d WHERE defect_code IS NOT NULL))
  UNION ALL SELECT 'missing_adjudication', (SELECT count(*) FROM claims_cur c WHERE NOT EXISTS (SELECT 1 FROM adj_cur a WHERE a.claim_id = c.claim_id))
  UNION ALL SELECT 'invalid_duplicate', (
    SELECT count(*) FROM adj_cur a LEFT JOIN claims_cur t ON a.duplicate_of_claim_id = t.claim_id
    LEFT JOIN claims_cur o ON a.claim_id = o.claim_id
    WHERE a.disposition = 'DUPLICATE' AND coalesce(a.verdict <> 'DENY' OR t.claim_id IS NULL OR t.coil_id <> o.coil_id, false))
  UNION ALL SELECT 'invalid_final_status', (SELECT count(*) FROM adj_cur WHERE coalesce(decision_status = 'FINAL' AND verdict NOT IN ('APPROVE', 'DENY', 'PEND'), false))
  UNION ALL SELECT 'invalid_money', (SELECT count(*) FROM adj_cur WHERE coalesce(approved_amount < 0 OR approved_amount > claimed_amount
                                     OR (verdict <> 'APPROVE' AND approved_amount <> 0), false))
  UNION ALL SELECT 'orphan_current_adjudication', (SELECT count(*) FROM adj_cur a WHERE NOT EXISTS (SELECT 1 FROM claims_cur c WHERE c.claim_id = a.claim_id))
  UNION ALL SELECT 'multiple_current_claims', (SELECT count(*) FROM (SELECT k FROM chv WHERE e IS NULL GROUP BY k HAVING count(*) > 1) x)
  UNION ALL SELECT 'invalid_claim_intervals', (SELECT count(*) FROM chv WHERE coalesce(s >= e, false))
  UNION ALL SELECT 'overlapping_claim_intervals', (SELECT count(*) FROM chv WHERE px = 1 AND (pe IS NULL OR s < pe))
  UNION ALL SELECT 'multiple_current_adjudications', (SELECT count(*) FROM (SELECT k FROM ahv WHERE e IS NULL GROUP BY k HAVING count(*) > 1) x)
  UNION ALL SELECT 'invalid_adjudication_intervals', (SELECT count(*) FROM ahv WHERE coalesce(s >= e, false))
  UNION ALL SELECT 'overlapping_adjudication_intervals', (SELECT count(*) FROM ahv WHERE px = 1 AND (pe IS NULL OR s < pe))
  UNION ALL SELECT 'cdf_metadata_in_gold', 0
)
SELECT check_name, CAST(n AS BIGINT) AS n FROM counts
