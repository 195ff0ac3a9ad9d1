-- Components of claims linked by a shared heat, coating lot or raw material lot (recursive closure).
WITH RECURSIVE {published},
m AS (
  SELECT c.claim_id, 'heat_no:' || h.heat_no AS v FROM claims_cur c JOIN coils_ship h ON c.coil_id = h.coil_id WHERE h.heat_no IS NOT NULL
  UNION SELECT c.claim_id, 'coating_supplier_lot:' || h.coating_supplier_lot FROM claims_cur c JOIN coils_ship h ON c.coil_id = h.coil_id WHERE h.coating_supplier_lot IS NOT NULL
  UNION SELECT c.claim_id, 'raw_material_lot:' || h.raw_material_lot FROM claims_cur c JOIN coils_ship h ON c.coil_id = h.coil_id WHERE h.raw_material_lot IS NOT NULL
),
e AS (SELECT DISTINCT a.claim_id AS src, b.claim_id AS dst FROM m a JOIN m b ON a.v = b.v),
reach(src, dst) AS (
  SELECT claim_id, claim_id FROM claims_cur
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON r.dst = e.src
),
lab AS (SELECT src AS claim_id, min(dst) AS component_id FROM reach GROUP BY src)
SELECT claim_id, component_id, CAST(count(*) OVER (PARTITION BY component_id) AS BIGINT) AS component_size FROM lab
