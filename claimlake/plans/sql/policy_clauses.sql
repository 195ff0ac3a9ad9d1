-- Citable clause rows of the latest policy document.
WITH {published},
spec AS (
  SELECT (e->>'grade') || '/' || r || '/' || (e->>'spec_edition') || '/' || k AS citation_key, 'spec' AS corpus,
         k AS section_ref, json_extract_string(e->'clauses', '$."' || k || '"') AS clause_text, source_sha256
  FROM policy_doc, unnest(CAST(json_extract(body, '$.specs.entries') AS JSON[])) AS t(e),
       unnest(CAST(json_extract(body, '$.specs.regions') AS VARCHAR[])) AS u(r), unnest(json_keys(e->'clauses')) AS s(k)
),
war AS (
  SELECT (p->>'product_line') || '/' || r || '/' || (v->>'version') || '/' || k AS citation_key, 'warranty' AS corpus,
         k AS section_ref, json_extract_string(body, '$.warranties.coverage.clauses."' || k || '"') AS clause_text, source_sha256
  FROM policy_doc, unnest(CAST(json_extract(body, '$.warranties.products') AS JSON[])) AS t(p),
       unnest(CAST(json_extract(body, '$.warranties.versions') AS JSON[])) AS w(v),
       unnest(CAST(json_extract(body, '$.warranties.regions') AS VARCHAR[])) AS u(r),
       unnest(json_keys(json_extract(body, '$.warranties.coverage.clauses'))) AS s(k)
)
SELECT citation_key, corpus, section_ref, clause_text, sha256(clause_text) AS clause_sha256, source_sha256
FROM (SELECT * FROM spec UNION ALL SELECT * FROM war) x
