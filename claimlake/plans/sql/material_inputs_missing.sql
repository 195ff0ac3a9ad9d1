-- Claims lacking a coil, certificate, spec or warranty term.
WITH {published}, m AS (
  SELECT claim_id, list_filter([
    CASE WHEN NOT coil_found THEN 'coil' END,
    CASE WHEN cert_id IS NULL THEN 'certificate' END,
    CASE WHEN NOT coalesce(spec_found, false) THEN 'spec' END,
    CASE WHEN claim_type = 'coating_warranty' AND NOT warranty_found THEN 'warranty' END
  ], lambda x: x IS NOT NULL) AS missing FROM inputs
)
SELECT * FROM m WHERE len(missing) > 0
