-- Current state of every claim not deleted: the last non-pre-image change per claim.
SELECT claim_id, coil_id, customer_id, claim_type, claim_date, install_date, environment, installation,
       coast_distance_km, defect_code, defect_narrative, claimed_tonnage, claimed_freight, data_provenance
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY _sort_by DESC) AS rn
  FROM claim_changes WHERE _change_type <> 'update_preimage'
) t
WHERE rn = 1 AND _change_type <> 'delete'
