-- Published tables shared by the reference queries; the loader puts these definitions in
-- front of every query that starts with "WITH {published}".
claims_cur AS (
  SELECT claim_id, coil_id, customer_id, claim_type, claim_date, install_date, environment, installation,
         coast_distance_km, defect_code, defect_narrative, claimed_tonnage, claimed_freight, data_provenance
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _sort_by DESC) AS rn
        FROM claim_changes WHERE _change_type <> 'update_preimage') t
  WHERE rn = 1 AND _change_type <> 'delete'
),
adj_cur AS (
  SELECT * EXCLUDE (cited_clause_ids, rn, _change_type, _lsn, _xid, _commit_ts, _sort_by),
         CASE WHEN cited_clause_ids IS NULL THEN NULL ELSE
           list_transform(regexp_extract_all(regexp_replace(cited_clause_ids, '^\{|\}$', '', 'g'), '"[^"]*"|[^,]+'),
                          lambda x: regexp_replace(x, '^"|"$', '', 'g')) END AS cited_list
  FROM (SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
        FROM adjudication_changes WHERE _change_type <> 'update_preimage') t
  WHERE rn = 1 AND _change_type <> 'delete'
),
coils_ship AS (
  SELECT * EXCLUDE (rn, _source_file, _file_modified_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY coil_id ORDER BY ship_date DESC NULLS LAST, prod_date DESC NULLS LAST,
      heat_no DESC NULLS LAST, grade DESC NULLS LAST, spec_edition DESC NULLS LAST, product_line DESC NULLS LAST,
      coating_class DESC NULLS LAST, region DESC NULLS LAST, customer_id DESC NULLS LAST,
      ordered_gauge_mm DESC NULLS LAST, gauge_mm DESC NULLS LAST, ordered_width_mm DESC NULLS LAST,
      width_mm DESC NULLS LAST, coating_weight_g_m2 DESC NULLS LAST, line DESC NULLS LAST, prod_date DESC NULLS LAST,
      ship_date DESC NULLS LAST, raw_material_lot DESC NULLS LAST, coating_supplier_lot DESC NULLS LAST,
      raw_material_supplier_id DESC NULLS LAST, coating_supplier_id DESC NULLS LAST, shipped_tonnage DESC NULLS LAST,
      unit_price DESC NULLS LAST) AS rn
    FROM heats_coils) t WHERE rn = 1
),
coils_up AS (
  SELECT * EXCLUDE (rn, _source_file, _file_modified_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY coil_id ORDER BY _file_modified_at DESC, _source_file DESC,
      heat_no DESC NULLS LAST, grade DESC NULLS LAST, spec_edition DESC NULLS LAST, product_line DESC NULLS LAST,
      coating_class DESC NULLS LAST, region DESC NULLS LAST, customer_id DESC NULLS LAST,
      ordered_gauge_mm DESC NULLS LAST, gauge_mm DESC NULLS LAST, ordered_width_mm DESC NULLS LAST,
      width_mm DESC NULLS LAST, coating_weight_g_m2 DESC NULLS LAST, line DESC NULLS LAST, prod_date DESC NULLS LAST,
      ship_date DESC NULLS LAST, raw_material_lot DESC NULLS LAST, coating_supplier_lot DESC NULLS LAST,
      raw_material_supplier_id DESC NULLS LAST, coating_supplier_id DESC NULLS LAST, shipped_tonnage DESC NULLS LAST,
      unit_price DESC NULLS LAST) AS rn
    FROM heats_coils) t WHERE rn = 1
),
customers_d AS (
  SELECT customer_id, customer_name FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS FIRST, segment ASC NULLS FIRST) AS rn
    FROM customers) t WHERE rn = 1
),
suppliers_d AS (
  SELECT supplier_id, supplier_name, supplier_type FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY supplier_name ASC NULLS FIRST, supplier_type ASC NULLS FIRST) AS rn
    FROM suppliers) t WHERE rn = 1
),
defects_d AS (
  SELECT defect_code, description, process_step FROM (
    SELECT *, row_number() OVER (PARTITION BY defect_code ORDER BY description ASC NULLS FIRST, process_step ASC NULLS FIRST) AS rn
    FROM defect_codes) t WHERE rn = 1
),
records_latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id
      ORDER BY record_version DESC NULLS LAST, created_at DESC NULLS LAST, idempotency_key DESC NULLS LAST) AS rn
    FROM (SELECT DISTINCT ON (adjudication_id, record_version) * FROM decision_records WHERE _change_type = 'insert') d
  ) t WHERE rn = 1
),
risk_members AS (
  SELECT c.claim_id, c.customer_id, k.heat_no FROM claims_cur c JOIN coils_up k ON c.coil_id = k.coil_id
  WHERE k.heat_no IS NOT NULL
),
risk_clusters AS (
  SELECT heat_no, min(claim_id) AS cluster_id, CAST(count(*) AS INTEGER) AS cluster_size,
         CAST(count(DISTINCT customer_id) AS INTEGER) AS n_customers
  FROM risk_members GROUP BY heat_no
),
risk AS (
  SELECT p.customer_id, s.heat_no, s.cluster_id, s.cluster_size,
         least(1.0, CAST(round(CAST(3 * (cluster_size - n_customers) AS DECIMAL(38, 18)) / (2 * cluster_size), 4) AS DOUBLE)) AS risk_score,
         least(1.0, CAST(round(CAST(3 * (cluster_size - n_customers) AS DECIMAL(38, 18)) / (2 * cluster_size), 4) AS DOUBLE)) >= 0.75
           AND cluster_size >= 3 AS high_risk
  FROM (SELECT DISTINCT customer_id, heat_no FROM risk_members WHERE customer_id IS NOT NULL) p JOIN risk_clusters s USING (heat_no)
),
claimed_coil AS (
  SELECT claim_id, claim_date, claim_type, k.customer_id, coil_id, heat_no, claimed_tonnage, defect_code,
         product_line AS product, grade, coating_class AS coating, region, line
  FROM claims_cur k JOIN coils_ship USING (coil_id)
),
recorded AS (
  SELECT adjudication_id, over_claim_flag AS caught, duplicate_flag AS repeated, cited_clause_ids, authorities_source_sha256,
         record_version AS decision_record_version, agent_model_name, prompt_version, schema_version,
         recommended_verdict AS agent_recommended_verdict, recommended_disposition AS agent_recommended_disposition,
         CAST(approved_amount AS DECIMAL(18, 2)) AS agent_recommended_amount,
         CAST(TRY(json_extract_string(flags, '$.fraud_risk')) AS BOOLEAN) AS flagged,
         CAST(TRY(json_extract_string(conformance, '$.conforms')) AS BOOLEAN) AS material_in_spec,
         CAST(TRY(json_extract_string(coverage, '$.covered')) AS BOOLEAN) AS warranty_covered
  FROM records_latest
),
recovery AS (
  SELECT supplier_id AS recovery_supplier_id, supplier_name AS recovery_supplier_name, supplier_type AS recovery_supplier_type
  FROM suppliers_d
),
heat_risk AS (
  SELECT customer_id, heat_no, cluster_id AS graph_cluster_id, cluster_size AS graph_cluster_size,
         risk_score AS customer_heat_risk_score, high_risk
  FROM risk
),
-- One row per current adjudication; holds more columns than the published fact.
fact AS (
  SELECT * EXCLUDE (description),
         description AS defect_description,
         ifnull(defect_failure_mode_code, defect_code) AS failure_mode_code,
         CAST(finalized_at AS DATE) - claim_date AS cycle_time_days,
         ifnull(flagged, false) AS fraud_risk_flag,
         ifnull(caught, false) AS over_claim_flag,
         ifnull(repeated, disposition = 'DUPLICATE') AS duplicate_flag,
         ifnull(customer_heat_risk_score > 0, false) AS customer_heat_risky,
         ifnull(high_risk, false) AS customer_heat_high_risk
  FROM (SELECT * EXCLUDE (decision_record_version) FROM adj_cur)
  JOIN claimed_coil USING (claim_id)
  LEFT JOIN recorded USING (adjudication_id)
  LEFT JOIN recovery USING (recovery_supplier_id)
  LEFT JOIN heat_risk USING (customer_id, heat_no)
  LEFT JOIN customers_d USING (customer_id)
  LEFT JOIN defects_d USING (defect_code)
),
policy_doc AS (
  SELECT body, sha256(body) AS source_sha256 FROM policy_documents ORDER BY published_at DESC, doc_id DESC LIMIT 1
),
spec_p AS (
  SELECT e->>'grade' AS grade, e->>'spec_edition' AS spec_edition, r AS region,
         CAST(e->'chemistry'->'carbon_pct'->>'min' AS DOUBLE) AS carbon_pct_min,
         CAST(e->'chemistry'->'carbon_pct'->>'max' AS DOUBLE) AS carbon_pct_max,
         CAST(e->'chemistry'->'manganese_pct'->>'min' AS DOUBLE) AS manganese_pct_min,
         CAST(e->'chemistry'->'manganese_pct'->>'max' AS DOUBLE) AS manganese_pct_max,
         CAST(e->'mechanical'->'yield_mpa'->>'min' AS DOUBLE) AS yield_mpa_min,
         CAST(e->'mechanical'->'yield_mpa'->>'max' AS DOUBLE) AS yield_mpa_max,
         CAST(e->'mechanical'->'tensile_mpa'->>'min' AS DOUBLE) AS tensile_mpa_min,
         CAST(e->'mechanical'->'tensile_mpa'->>'max' AS DOUBLE) AS tensile_mpa_max,
         CAST(e->'mechanical'->'elongation_pct'->>'min' AS DOUBLE) AS elongation_pct_min,
         CAST(e->'mechanical'->'elongation_pct'->>'max' AS DOUBLE) AS elongation_pct_max,
         CAST(e->>'gauge_tolerance_mm' AS DOUBLE) AS gauge_tolerance_mm,
         CAST(e->>'width_tolerance_mm' AS DOUBLE) AS width_tolerance_mm,
         CAST(e->>'min_coating_g_m2' AS DOUBLE) AS min_coating_g_m2,
         CAST(e->>'coating_adhesion_required' AS BOOLEAN) AS coating_adhesion_required,
         source_sha256
  FROM policy_doc, unnest(CAST(json_extract(body, '$.specs.entries') AS JSON[])) AS t(e),
       unnest(CAST(json_extract(body, '$.specs.regions') AS VARCHAR[])) AS u(r)
),
warranty_t AS (
  SELECT p->>'product_line' AS product_line, p->>'coating_class' AS coating_class, r AS region, v->>'version' AS version,
         CAST(v->>'effective_from' AS DATE) AS effective_from, CAST(v->>'effective_to' AS DATE) AS effective_to,
         CAST(v->>'duration_months' AS INTEGER) AS duration_months,
         CAST(v->>'full_coverage_months' AS INTEGER) AS full_coverage_months,
         CAST(p->>'min_coating_g_m2' AS DOUBLE) AS min_coating_g_m2,
         CAST(json_extract_string(body, '$.warranties.coverage.min_coast_distance_km') AS DOUBLE) AS min_coast_distance_km,
         CAST(json_extract(body, '$.warranties.coverage.excluded_environments') AS VARCHAR[]) AS excluded_environments,
         CAST(json_extract(body, '$.warranties.coverage.excluded_installations') AS VARCHAR[]) AS excluded_installations,
         json_extract_string(body, '$.warranties.coverage.proration_method') AS proration_method,
         CAST(json_extract_string(body, '$.warranties.coverage.freight_covered') AS BOOLEAN) AS freight_covered,
         CAST(json_extract_string(body, '$.warranties.coverage.freight_cap') AS DOUBLE) AS freight_cap,
         source_sha256
  FROM policy_doc, unnest(CAST(json_extract(body, '$.warranties.products') AS JSON[])) AS t(p),
       unnest(CAST(json_extract(body, '$.warranties.versions') AS JSON[])) AS w(v),
       unnest(CAST(json_extract(body, '$.warranties.regions') AS VARCHAR[])) AS u(r)
),
claim_in AS (
  SELECT c.*, h.coil_id IS NOT NULL AS coil_found, h.heat_no, h.grade, h.spec_edition, h.product_line, h.coating_class,
         h.region, h.ordered_gauge_mm, h.gauge_mm, h.ordered_width_mm, h.width_mm, h.coating_weight_g_m2,
         h.ship_date, h.shipped_tonnage, h.unit_price
  FROM claims_cur c LEFT JOIN coils_ship h ON c.coil_id = h.coil_id
),
with_spec AS (
  SELECT ci.*, s.grade IS NOT NULL AS spec_found, s.carbon_pct_min, s.carbon_pct_max, s.manganese_pct_min,
         s.manganese_pct_max, s.yield_mpa_min, s.yield_mpa_max, s.tensile_mpa_min, s.tensile_mpa_max,
         s.elongation_pct_min, s.elongation_pct_max, s.gauge_tolerance_mm, s.width_tolerance_mm,
         s.min_coating_g_m2 AS spec_min_coating, s.coating_adhesion_required
  FROM claim_in ci LEFT JOIN spec_p s ON ci.grade = s.grade AND ci.spec_edition = s.spec_edition AND ci.region = s.region
),
term_match AS (
  SELECT claim_id, version, duration_months, full_coverage_months, min_coast_distance_km, excluded_environments,
         excluded_installations, freight_cap FROM (
    SELECT ws.claim_id, w.*, row_number() OVER (PARTITION BY ws.claim_id ORDER BY w.effective_from DESC, w.version DESC) AS rn
    FROM with_spec ws JOIN warranty_t w ON ws.product_line = w.product_line AND ws.region = w.region
      AND w.effective_from <= ws.ship_date AND ws.ship_date < w.effective_to
  ) t WHERE rn = 1
),
certs_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY coil_id ORDER BY cert_date DESC NULLS LAST, cert_id DESC) AS rn
    FROM mill_test_certs WHERE coil_id IS NOT NULL) t WHERE rn = 1
),
inputs AS (
  SELECT ws.*, tm.version IS NOT NULL AS warranty_found, tm.version AS warranty_version, tm.duration_months,
         tm.full_coverage_months, tm.min_coast_distance_km, tm.excluded_environments, tm.excluded_installations,
         tm.freight_cap, mc.cert_id, mc.carbon_pct, mc.manganese_pct, mc.yield_mpa, mc.tensile_mpa, mc.elongation_pct,
         mc.coating_adhesion_pass,
         (year(ws.claim_date) * 12 + month(ws.claim_date)) - (year(ws.ship_date) * 12 + month(ws.ship_date))
           - CASE WHEN day(ws.claim_date) < day(ws.ship_date) THEN 1 ELSE 0 END AS elapsed_months
  FROM with_spec ws LEFT JOIN term_match tm ON ws.claim_id = tm.claim_id
  LEFT JOIN certs_latest mc ON ws.coil_id = mc.coil_id AND ws.coil_found
),
conf AS (
  SELECT claim_id, cert_id, list_filter([
      CASE WHEN carbon_pct < carbon_pct_min OR carbon_pct > carbon_pct_max THEN 'carbon_pct' END,
      CASE WHEN manganese_pct < manganese_pct_min OR manganese_pct > manganese_pct_max THEN 'manganese_pct' END,
      CASE WHEN yield_mpa < yield_mpa_min OR yield_mpa > yield_mpa_max THEN 'yield_mpa' END,
      CASE WHEN tensile_mpa < tensile_mpa_min OR tensile_mpa > tensile_mpa_max THEN 'tensile_mpa' END,
      CASE WHEN elongation_pct < elongation_pct_min OR elongation_pct > elongation_pct_max THEN 'elongation_pct' END,
      CASE WHEN abs(gauge_mm - ordered_gauge_mm) > gauge_tolerance_mm THEN 'gauge_mm' END,
      CASE WHEN abs(width_mm - ordered_width_mm) > width_tolerance_mm THEN 'width_mm' END,
      CASE WHEN coating_weight_g_m2 < spec_min_coating THEN 'coating_weight_g_m2' END,
      CASE WHEN coalesce(coating_adhesion_required, false) AND coating_adhesion_pass = false THEN 'coating_adhesion' END
    ], lambda x: x IS NOT NULL) AS failures
  FROM inputs WHERE coil_found AND cert_id IS NOT NULL AND spec_found
),
cov AS (
  SELECT claim_id, elapsed_months,
         list_filter([
           CASE WHEN elapsed_months > duration_months THEN 'duration_expired' END,
           CASE WHEN environment IS NOT NULL AND list_contains(excluded_environments, environment) THEN 'environment:' || environment END,
           CASE WHEN installation IS NOT NULL AND list_contains(excluded_installations, installation) THEN 'installation:' || installation END,
           CASE WHEN coast_distance_km IS NOT NULL AND CAST(coast_distance_km AS DOUBLE) < min_coast_distance_km THEN 'coast_distance' END
         ], lambda x: x IS NOT NULL) AS exclusions_hit,
         CASE WHEN elapsed_months <= full_coverage_months THEN 1.0
              WHEN duration_months = full_coverage_months THEN 0.0
              ELSE greatest(0.0, CAST(round(CAST(duration_months - elapsed_months AS DECIMAL(38, 18)) / (duration_months - full_coverage_months), 6) AS DOUBLE))
         END AS proration_factor
  FROM inputs WHERE claim_type = 'coating_warranty' AND warranty_found AND coil_found
),
stl AS (
  SELECT i.claim_id,
         CAST(least(claimed_tonnage, shipped_tonnage) AS DECIMAL(12, 3)) AS covered_tonnage,
         CASE WHEN claim_type = 'coating_warranty' THEN CAST(0 AS DECIMAL(18, 2))
              ELSE CAST(least(coalesce(claimed_freight, 0), coalesce(CAST(freight_cap AS DECIMAL(18, 2)), 0)) AS DECIMAL(18, 2)) END AS freight_amount,
         CAST(round(CASE WHEN claim_type = 'coating_warranty'
                    THEN least(claimed_tonnage, shipped_tonnage) * unit_price * CAST(coalesce(cv.proration_factor, 0.0) AS DECIMAL(20, 6))
                    ELSE least(claimed_tonnage, shipped_tonnage) * unit_price
                         + least(coalesce(claimed_freight, 0), coalesce(CAST(freight_cap AS DECIMAL(18, 2)), 0)) END, 2) AS DECIMAL(18, 2)) AS approved_amount,
         CAST(round(claimed_tonnage * unit_price + coalesce(claimed_freight, 0), 2) AS DECIMAL(18, 2)) AS claimed_amount,
         claimed_tonnage > shipped_tonnage OR coalesce(claimed_freight, 0) > coalesce(CAST(freight_cap AS DECIMAL(18, 2)), 0) AS over_claim_detected
  FROM inputs i LEFT JOIN cov cv ON i.claim_id = cv.claim_id
  WHERE coil_found AND claimed_tonnage IS NOT NULL AND shipped_tonnage IS NOT NULL AND unit_price IS NOT NULL
)
,
grams AS (
  SELECT claim_id, coil_id, claim_date, defect_code, claimed_tonnage, coalesce(claimed_freight, 0) AS freight,
         list_distinct(flatten(list_transform(
           regexp_extract_all(lower(coalesce(defect_narrative, '')), '[\p{L}\p{N}]+'),
           lambda w: list_transform(range(1, length(w) + 2), lambda i: substr('  ' || w || ' ', i, 3))))) AS g
  FROM claims_cur
),
dup_pairs AS (
  SELECT x.claim_id AS xid, c.claim_id AS cid,
         coalesce(x.defect_code = c.defect_code AND abs(x.freight - c.freight) <= 0.01
                  AND abs(x.claimed_tonnage - c.claimed_tonnage) <= 0.001, false) AS same,
         CASE WHEN len(x.g) = 0 OR len(c.g) = 0 THEN 0.0
              ELSE CAST(len(list_intersect(x.g, c.g)) AS DOUBLE) / len(list_distinct(list_concat(x.g, c.g))) END AS sim
  FROM grams x JOIN grams c ON x.coil_id = c.coil_id AND x.claim_id <> c.claim_id
   AND date_diff('day', c.claim_date, x.claim_date) BETWEEN 0 AND 7
),
dup_top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY xid ORDER BY sim DESC, cid) AS rn FROM dup_pairs) t WHERE rn <= 25
),
dup_agg AS (
  SELECT xid, count(*) AS n,
         arg_min(cid, rn) FILTER (WHERE same AND sim >= 0.9) AS dup_of,
         arg_min(sim, rn) FILTER (WHERE same AND sim >= 0.9) AS match_sim,
         arg_min(sim, rn) AS best_sim
  FROM dup_top GROUP BY xid
),
linkage AS (
  SELECT c.claim_id, d.dup_of IS NOT NULL AS is_duplicate, d.dup_of AS duplicate_of_claim_id,
         coalesce(d.match_sim, d.best_sim) AS similarity, CAST(coalesce(d.n, 0) AS INTEGER) AS candidates
  FROM claims_cur c LEFT JOIN dup_agg d ON c.claim_id = d.xid
),
decision AS (
  SELECT i.claim_id, i.claim_type, i.customer_id, i.heat_no,
         len(list_filter([
           CASE WHEN NOT i.coil_found THEN 'coil' END, CASE WHEN i.cert_id IS NULL THEN 'certificate' END,
           CASE WHEN NOT coalesce(i.spec_found, false) THEN 'spec' END,
           CASE WHEN i.claim_type = 'coating_warranty' AND NOT i.warranty_found THEN 'warranty' END], lambda x: x IS NOT NULL)) > 0
           OR s.claim_id IS NULL AS missing,
         coalesce(l.is_duplicate, false) AS is_dup, cf.failures, len(cf.failures) = 0 AS conforms,
         len(cv.exclusions_hit) = 0 AS covered, s.approved_amount AS settle_amount,
         coalesce(s.over_claim_detected AND s.approved_amount < s.claimed_amount, false) AS over_partial,
         r.risk_score
  FROM inputs i
  LEFT JOIN stl s ON i.claim_id = s.claim_id
  LEFT JOIN conf cf ON i.claim_id = cf.claim_id
  LEFT JOIN cov cv ON i.claim_id = cv.claim_id
  LEFT JOIN linkage l ON i.claim_id = l.claim_id
  LEFT JOIN risk r ON i.customer_id = r.customer_id AND i.heat_no = r.heat_no
),
ruled AS (
  SELECT *, CASE WHEN missing THEN NULL
                 WHEN is_dup THEN 'R1_duplicate'
                 WHEN claim_type IS NULL OR claim_type NOT IN ('material_nonconformance', 'coating_warranty') THEN 'R2_unknown_claim_type'
                 WHEN NOT (CASE WHEN claim_type = 'material_nonconformance' THEN NOT conforms ELSE coalesce(covered, false) END) THEN 'R4_ineligible'
                 WHEN claim_type = 'material_nonconformance' AND list_has_any(failures, ['coating_adhesion', 'coating_weight_g_m2']) THEN 'R5_supplier_attributable'
                 WHEN over_partial THEN 'R6_over_claim_partial'
                 ELSE 'R7_credit' END AS rule
  FROM decision
),
batch AS (
  SELECT claim_id,
         CASE rule WHEN 'R1_duplicate' THEN 'DENY' WHEN 'R2_unknown_claim_type' THEN 'PEND_INVESTIGATE' WHEN 'R4_ineligible' THEN 'DENY'
                   WHEN 'R5_supplier_attributable' THEN 'APPROVE' WHEN 'R6_over_claim_partial' THEN 'APPROVE' WHEN 'R7_credit' THEN 'APPROVE' END AS verdict,
         CASE rule WHEN 'R1_duplicate' THEN 'DUPLICATE' WHEN 'R2_unknown_claim_type' THEN 'PEND_INVESTIGATE' WHEN 'R4_ineligible' THEN 'DENY'
                   WHEN 'R5_supplier_attributable' THEN 'REPLACEMENT' WHEN 'R6_over_claim_partial' THEN 'REWORK' WHEN 'R7_credit' THEN 'CREDIT' END AS disposition,
         CASE WHEN rule IS NULL THEN NULL WHEN rule IN ('R5_supplier_attributable', 'R6_over_claim_partial', 'R7_credit') THEN settle_amount
              ELSE CAST(0 AS DECIMAL(18, 2)) END AS approved_amount,
         CASE WHEN rule IS NULL THEN 'missing_inputs' WHEN rule = 'R1_duplicate' THEN 'duplicate_claim'
              WHEN rule = 'R2_unknown_claim_type' THEN 'unknown_claim_type'
              WHEN claim_type = 'material_nonconformance' THEN CASE WHEN conforms THEN 'in_spec_per_mtc' ELSE 'nonconforming' END
              ELSE CASE WHEN coalesce(covered, false) THEN 'covered' ELSE 'not_covered' END END AS reason,
         coalesce(risk_score >= 0.5, false) AS fraud_review_suggested
  FROM ruled
)
,
claims_hist AS (
  SELECT claim_id, claim_type, claim_date, s AS start_at, e AS end_at FROM (
    SELECT *, _sort_by AS s, lead(_sort_by) OVER (PARTITION BY claim_id ORDER BY _sort_by) AS e
    FROM (SELECT DISTINCT ON (claim_id, _sort_by) * FROM claim_changes WHERE _change_type <> 'update_preimage') x
  ) t WHERE _change_type IN ('insert', 'update_postimage')
),
adj_hist AS (
  SELECT * FROM (
    SELECT *, _sort_by AS s, lead(_sort_by) OVER (PARTITION BY adjudication_id ORDER BY _sort_by) AS e,
           CASE WHEN cited_clause_ids IS NULL THEN NULL ELSE
             list_transform(regexp_extract_all(regexp_replace(cited_clause_ids, '^\{|\}$', '', 'g'), '"[^"]*"|[^,]+'),
                            lambda x: regexp_replace(x, '^"|"$', '', 'g')) END AS cited_list
    FROM (SELECT DISTINCT ON (adjudication_id, _sort_by) * FROM adjudication_changes WHERE _change_type <> 'update_preimage') x
  ) t WHERE _change_type IN ('insert', 'update_postimage')
),
gold AS (
  SELECT adjudication_id, claim_id, claim_type, claim_date, verdict, disposition, approved_amount, cited_clause_ids,
         duplicate_of_claim_id, finalized_at FROM (
    SELECT a.adjudication_id, a.claim_id, c.claim_type, c.claim_date, a.verdict, a.disposition, a.approved_amount,
           a.cited_list AS cited_clause_ids, a.duplicate_of_claim_id, a.finalized_at,
           row_number() OVER (PARTITION BY a.adjudication_id ORDER BY a.s DESC, c.start_at DESC) AS rn
    FROM adj_hist a JOIN claims_hist c ON a.claim_id = c.claim_id AND c.start_at <= a.s AND (c.end_at IS NULL OR a.s < c.end_at)
    WHERE a.decision_status = 'FINAL' AND a.finalized_at IS NOT NULL AND a.idempotency_key IS NULL
  ) t WHERE rn = 1
),
gold1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY finalized_at DESC NULLS LAST, adjudication_id DESC) AS rn FROM gold) t
  WHERE rn = 1
),
scores AS (
  SELECT r.run_id, r.candidate, r.claim_id,
    CASE WHEN r.error IS NOT NULL THEN false ELSE coalesce(
      (CASE WHEN r.verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE r.verdict END) = (CASE WHEN g.verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE g.verdict END), false) END AS verdict_match,
    CASE WHEN r.error IS NOT NULL THEN false ELSE coalesce(r.disposition = g.disposition, false) END AS disposition_match,
    CASE WHEN r.error IS NOT NULL THEN false ELSE coalesce(abs(r.approved_amount - g.approved_amount) <= 0.005, false) END AS amount_matches_gold,
    CASE WHEN r.error IS NOT NULL THEN true ELSE coalesce(NOT (g.disposition = 'DUPLICATE' AND
      (coalesce((CASE WHEN r.verdict = 'PEND_INVESTIGATE' THEN 'PEND' ELSE r.verdict END) = 'APPROVE', false) OR coalesce(r.approved_amount > 0, false))), true) END AS no_payable_duplicate,
    CASE WHEN r.error IS NOT NULL THEN false ELSE
      len(list_filter(coalesce(r.cited_clause_ids, []), lambda x: NOT list_contains(coalesce(g.cited_clause_ids, []), x))) = 0 END AS citations_subset,
    CASE WHEN r.error IS NOT NULL THEN 0.0 WHEN len(coalesce(g.cited_clause_ids, [])) = 0 THEN 1.0
         ELSE CAST(len(list_intersect(g.cited_clause_ids, coalesce(r.cited_clause_ids, []))) AS DOUBLE) / len(g.cited_clause_ids) END AS citation_recall,
    CASE WHEN r.error IS NOT NULL THEN 0.0 WHEN len(coalesce(g.cited_clause_ids, [])) = 0 THEN 1.0
         WHEN list_position(list_transform(coalesce(r.cited_clause_ids, []), lambda x: list_contains(g.cited_clause_ids, x)), true) > 0
         THEN 1.0 / list_position(list_transform(coalesce(r.cited_clause_ids, []), lambda x: list_contains(g.cited_clause_ids, x)), true)
         ELSE 0.0 END AS reciprocal_rank
  FROM candidate_runs r JOIN gold1 g ON r.claim_id = g.claim_id
),
scores_long AS (
  SELECT candidate, claim_id, 'verdict_match' AS metric, CAST(verdict_match AS DOUBLE) AS v FROM scores
  UNION ALL SELECT candidate, claim_id, 'disposition_match', CAST(disposition_match AS DOUBLE) FROM scores
  UNION ALL SELECT candidate, claim_id, 'amount_matches_gold', CAST(amount_matches_gold AS DOUBLE) FROM scores
  UNION ALL SELECT candidate, claim_id, 'no_payable_duplicate', CAST(no_payable_duplicate AS DOUBLE) FROM scores
  UNION ALL SELECT candidate, claim_id, 'citations_subset', CAST(citations_subset AS DOUBLE) FROM scores
  UNION ALL SELECT candidate, claim_id, 'citation_recall', citation_recall FROM scores
  UNION ALL SELECT candidate, claim_id, 'reciprocal_rank', reciprocal_rank FROM scores
),
summary AS (
  SELECT s.candidate, s.metric, avg(s.v) AS mean_value, CAST(count(s.v) AS BIGINT) AS n_measured,
         any_value(p.failures) AS failures, any_value(p.mean_tokens) AS mean_tokens, any_value(p.mean_latency_ms) AS mean_latency_ms
  FROM scores_long s LEFT JOIN (
    SELECT candidate, CAST(count(*) FILTER (WHERE error IS NOT NULL) AS BIGINT) AS failures, avg(tokens) AS mean_tokens,
           avg(latency_ms) AS mean_latency_ms FROM candidate_runs GROUP BY candidate) p ON s.candidate = p.candidate
  GROUP BY s.candidate, s.metric
)
