-- Upsert-and-reconcile plan from the previous to the latest policy document.
WITH docs AS (SELECT body, row_number() OVER (ORDER BY published_at DESC, doc_id DESC) AS rk FROM policy_documents),
spec AS (
  SELECT rk, 'spec_params' AS table_name, concat_ws('/', e->>'grade', e->>'spec_edition', r) AS row_key,
         concat_ws('|', e->>'grade', e->>'spec_edition', r,
           coalesce(CAST(CAST(e->'chemistry'->'carbon_pct'->>'min' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'chemistry'->'carbon_pct'->>'max' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'chemistry'->'manganese_pct'->>'min' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'chemistry'->'manganese_pct'->>'max' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'yield_mpa'->>'min' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'yield_mpa'->>'max' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'tensile_mpa'->>'min' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'tensile_mpa'->>'max' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'elongation_pct'->>'min' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->'mechanical'->'elongation_pct'->>'max' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->>'gauge_tolerance_mm' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->>'width_tolerance_mm' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->>'min_coating_g_m2' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(e->>'coating_adhesion_required' AS BOOLEAN) AS VARCHAR), '~')) AS v
  FROM docs, unnest(CAST(json_extract(body, '$.specs.entries') AS JSON[])) AS t(e),
       unnest(CAST(json_extract(body, '$.specs.regions') AS VARCHAR[])) AS u(r)
  WHERE rk <= 2
),
war AS (
  SELECT rk, 'warranty_terms' AS table_name, concat_ws('/', p->>'product_line', r, v->>'version') AS row_key,
         concat_ws('|', p->>'product_line', p->>'coating_class', r, v->>'version',
           coalesce(CAST(CAST(v->>'effective_from' AS DATE) AS VARCHAR), '~'), coalesce(CAST(CAST(v->>'effective_to' AS DATE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(v->>'duration_months' AS INTEGER) AS VARCHAR), '~'),
           coalesce(CAST(CAST(v->>'full_coverage_months' AS INTEGER) AS VARCHAR), '~'),
           coalesce(CAST(CAST(p->>'min_coating_g_m2' AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(json_extract_string(body, '$.warranties.coverage.min_coast_distance_km') AS DOUBLE) AS VARCHAR), '~'),
           coalesce(CAST(CAST(json_extract(body, '$.warranties.coverage.excluded_environments') AS VARCHAR[]) AS VARCHAR), '~'),
           coalesce(CAST(CAST(json_extract(body, '$.warranties.coverage.excluded_installations') AS VARCHAR[]) AS VARCHAR), '~'),
           coalesce(json_extract_string(body, '$.warranties.coverage.proration_method'), '~'),
           coalesce(CAST(CAST(json_extract_string(body, '$.warranties.coverage.freight_covered') AS BOOLEAN) AS VARCHAR), '~'),
           coalesce(CAST(CAST(json_extract_string(body, '$.warranties.coverage.freight_cap') AS DOUBLE) AS VARCHAR), '~')) AS v
  FROM docs, unnest(CAST(json_extract(body, '$.warranties.products') AS JSON[])) AS t(p),
       unnest(CAST(json_extract(body, '$.warranties.versions') AS JSON[])) AS w(v),
       unnest(CAST(json_extract(body, '$.warranties.regions') AS VARCHAR[])) AS u(r)
  WHERE rk <= 2
),
rows_ AS (SELECT * FROM spec UNION ALL SELECT * FROM war),
new AS (SELECT table_name, row_key, v FROM rows_ WHERE rk = 1),
old AS (SELECT table_name, row_key, v FROM rows_ WHERE rk = 2)
SELECT coalesce(n.table_name, o.table_name) AS table_name, coalesce(n.row_key, o.row_key) AS row_key,
       CASE WHEN o.row_key IS NULL THEN 'insert' WHEN n.row_key IS NULL THEN 'delete'
            WHEN n.v IS DISTINCT FROM o.v THEN 'update' ELSE 'unchanged' END AS action
FROM new n FULL OUTER JOIN old o ON n.table_name = o.table_name AND n.row_key = o.row_key
