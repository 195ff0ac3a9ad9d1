-- Top five policy clauses per claim by BM25 within the claim's own policy scope.
WITH {published},
clauses AS (
  SELECT (e->>'grade') || '/' || r || '/' || (e->>'spec_edition') || '/' || k AS citation_key, 'spec' AS corpus,
         (e->>'grade') || '/' || r || '/' || (e->>'spec_edition') AS scope,
         json_extract_string(e->'clauses', '$."' || k || '"') AS clause_text
  FROM policy_doc, unnest(CAST(json_extract(body, '$.specs.entries') AS JSON[])) AS t(e),
       unnest(CAST(json_extract(body, '$.specs.regions') AS VARCHAR[])) AS u(r), unnest(json_keys(e->'clauses')) AS s(k)
  UNION ALL
  SELECT (p->>'product_line') || '/' || r || '/' || (v->>'version') || '/' || k, 'warranty',
         (p->>'product_line') || '/' || r || '/' || (v->>'version'),
         json_extract_string(body, '$.warranties.coverage.clauses."' || k || '"')
  FROM policy_doc, unnest(CAST(json_extract(body, '$.warranties.products') AS JSON[])) AS t(p),
       unnest(CAST(json_extract(body, '$.warranties.versions') AS JSON[])) AS w(v),
       unnest(CAST(json_extract(body, '$.warranties.regions') AS VARCHAR[])) AS u(r),
       unnest(json_keys(json_extract(body, '$.warranties.coverage.clauses'))) AS s(k)
),
ctok AS (
  SELECT corpus, scope, citation_key, len(toks) AS dl, unnest(toks) AS token
  FROM (SELECT *, regexp_extract_all(lower(clause_text), '[\p{L}\p{N}]+') AS toks FROM clauses) x
),
stats AS (SELECT corpus, count(*) AS n, avg(len(regexp_extract_all(lower(clause_text), '[\p{L}\p{N}]+'))) AS avgdl FROM clauses GROUP BY corpus),
tf AS (SELECT corpus, scope, citation_key, dl, token, count(*) AS tf FROM ctok GROUP BY ALL),
df AS (SELECT corpus, token, count(*) AS df FROM tf GROUP BY ALL),
w AS (
  SELECT tf.corpus, tf.scope, tf.citation_key, tf.token,
         ln(1 + (s.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2 / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / s.avgdl)) AS w
  FROM tf JOIN df ON tf.corpus = df.corpus AND tf.token = df.token JOIN stats s ON tf.corpus = s.corpus
),
q AS (
  SELECT i.claim_id,
         CASE WHEN i.claim_type = 'material_nonconformance' THEN 'spec' WHEN i.claim_type = 'coating_warranty' THEN 'warranty' END AS corpus,
         CASE WHEN i.claim_type = 'material_nonconformance' AND i.spec_found THEN i.grade || '/' || i.region || '/' || i.spec_edition
              WHEN i.claim_type = 'coating_warranty' AND i.warranty_found THEN i.product_line || '/' || i.region || '/' || i.warranty_version END AS scope,
         i.defect_narrative
  FROM inputs i WHERE i.defect_narrative IS NOT NULL
),
qt AS (SELECT DISTINCT claim_id, corpus, scope, unnest(regexp_extract_all(lower(defect_narrative), '[\p{L}\p{N}]+')) AS token FROM q WHERE scope IS NOT NULL),
scored AS (
  SELECT qt.claim_id, w.citation_key, sum(w.w) AS score
  FROM qt JOIN w ON qt.corpus = w.corpus AND qt.scope = w.scope AND qt.token = w.token GROUP BY ALL HAVING sum(w.w) > 0
)
SELECT claim_id, rank_no, citation_key, score FROM (
  SELECT claim_id, CAST(row_number() OVER (PARTITION BY claim_id ORDER BY score DESC, citation_key) AS INTEGER) AS rank_no, citation_key, score
  FROM scored
) t WHERE rank_no <= 5
