-- Parity between current adjudications and a replica replayed from the feed.
WITH {published},
rep AS (
  SELECT adjudication_id FROM (
    SELECT *, row_number() OVER (PARTITION BY adjudication_id ORDER BY _sort_by DESC) AS rn
    FROM adjudication_changes WHERE _change_type <> 'update_preimage') t
  WHERE rn = 1 AND _change_type <> 'delete'
),
s AS (SELECT count(*) AS n FROM adj_cur), r AS (SELECT count(*) AS n FROM rep),
k AS (SELECT count(*) AS n FROM (SELECT adjudication_id FROM adj_cur) a FULL OUTER JOIN rep b USING (adjudication_id)
      WHERE a.adjudication_id IS NULL OR b.adjudication_id IS NULL)
SELECT 'row_count' AS check_name, CAST(s.n AS BIGINT) AS source_value, CAST(r.n AS BIGINT) AS replica_value, s.n = r.n AS matches FROM s, r
UNION ALL
SELECT 'key_set', CAST(k.n AS BIGINT), CAST(0 AS BIGINT), k.n = 0 FROM k
