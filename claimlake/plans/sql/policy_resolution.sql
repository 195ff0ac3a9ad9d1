-- Governing spec and warranty term of every current claim.
WITH {published}
SELECT claim_id, coil_found, coil_found AND spec_found AS spec_found,
       CASE WHEN spec_found THEN grade || '/' || region || '/' || spec_edition END AS spec_key,
       warranty_found, CASE WHEN warranty_found THEN product_line || '/' || region || '/' || warranty_version END AS warranty_key,
       duration_months, full_coverage_months, freight_cap
FROM inputs
