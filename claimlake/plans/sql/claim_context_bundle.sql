-- Review bundle per current claim.
WITH {published},
heat_cert AS (
  SELECT heat_no, cert_id, tensile_mpa FROM (
    SELECT *, row_number() OVER (PARTITION BY heat_no ORDER BY cert_date DESC NULLS LAST, cert_id DESC) AS rn
    FROM mill_test_certs WHERE heat_no IS NOT NULL) t WHERE rn = 1
)
SELECT c.claim_id, h.coil_id, h.heat_no, h.grade, h.ship_date, hc.cert_id, hc.tensile_mpa, cu.customer_name,
       r.customer_id IS NOT NULL AS risk_found, coalesce(r.risk_score, 0.0) AS risk_score, coalesce(r.high_risk, false) AS high_risk
FROM claims_cur c
LEFT JOIN coils_ship h ON c.coil_id = h.coil_id
LEFT JOIN heat_cert hc ON h.heat_no = hc.heat_no
LEFT JOIN customers_d cu ON c.customer_id = cu.customer_id
LEFT JOIN risk r ON c.customer_id = r.customer_id AND h.heat_no = r.heat_no
