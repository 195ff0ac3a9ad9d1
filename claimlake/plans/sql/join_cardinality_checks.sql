-- Declared relationships between published tables: parent repeats, orphans, NULL keys.
WITH {published},
rels AS (
  SELECT 'adjudications_current->claims_current:claim_id' AS relationship,
         (SELECT count(*) FROM (SELECT claim_id FROM claims_cur WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1) x) AS r,
         (SELECT count(*) FROM adj_cur a WHERE claim_id IS NOT NULL AND claim_id NOT IN (SELECT claim_id FROM claims_cur WHERE claim_id IS NOT NULL)) AS o,
         (SELECT count(*) FROM adj_cur WHERE claim_id IS NULL) AS z
  UNION ALL SELECT 'claims_current->coils_latest_upsert:coil_id',
         (SELECT count(*) FROM (SELECT coil_id FROM coils_up WHERE coil_id IS NOT NULL GROUP BY coil_id HAVING count(*) > 1) x),
         (SELECT count(*) FROM claims_cur WHERE coil_id IS NOT NULL AND coil_id NOT IN (SELECT coil_id FROM coils_up WHERE coil_id IS NOT NULL)),
         (SELECT count(*) FROM claims_cur WHERE coil_id IS NULL)
  UNION ALL SELECT 'claims_current->customers_dim:customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM customers_d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) x),
         (SELECT count(*) FROM claims_cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_d WHERE customer_id IS NOT NULL)),
         (SELECT count(*) FROM claims_cur WHERE customer_id IS NULL)
  UNION ALL SELECT 'claims_current->defect_codes_dim:defect_code',
         (SELECT count(*) FROM (SELECT defect_code FROM defects_d WHERE defect_code IS NOT NULL GROUP BY defect_code HAVING count(*) > 1) x),
         (SELECT count(*) FROM claims_cur WHERE defect_code IS NOT NULL AND defect_code NOT IN (SELECT defect_code FROM defects_d WHERE defect_code IS NOT NULL)),
         (SELECT count(*) FROM claims_cur WHERE defect_code IS NULL)
  UNION ALL SELECT 'mill_test_certs->coils_latest_upsert:coil_id',
         (SELECT count(*) FROM (SELECT coil_id FROM coils_up WHERE coil_id IS NOT NULL GROUP BY coil_id HAVING count(*) > 1) x),
         (SELECT count(*) FROM mill_test_certs WHERE coil_id IS NOT NULL AND coil_id NOT IN (SELECT coil_id FROM coils_up WHERE coil_id IS NOT NULL)),
         (SELECT count(*) FROM mill_test_certs WHERE coil_id IS NULL)
  UNION ALL SELECT 'coils_latest_upsert->suppliers_dim:coating_supplier_id',
         (SELECT count(*) FROM (SELECT supplier_id FROM suppliers_d WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1) x),
         (SELECT count(*) FROM coils_up WHERE coating_supplier_id IS NOT NULL AND coating_supplier_id NOT IN (SELECT supplier_id FROM suppliers_d WHERE supplier_id IS NOT NULL)),
         (SELECT count(*) FROM coils_up WHERE coating_supplier_id IS NULL)
  UNION ALL SELECT 'customer_heat_risk->customers_dim:customer_id',
         (SELECT count(*) FROM (SELECT customer_id FROM customers_d WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) x),
         (SELECT count(*) FROM risk WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers_d WHERE customer_id IS NOT NULL)),
         (SELECT count(*) FROM risk WHERE customer_id IS NULL)
)
SELECT relationship, CAST(r AS BIGINT) AS parent_key_repeats, CAST(o AS BIGINT) AS orphan_children, CAST(z AS BIGINT) AS null_keys,
       r = 0 AND o = 0 AND z = 0 AS valid
FROM rels
