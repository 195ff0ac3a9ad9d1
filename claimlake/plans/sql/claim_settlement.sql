-- Authoritative settlement per claim.
WITH {published}
SELECT claim_id, covered_tonnage, freight_amount, approved_amount, claimed_amount, over_claim_detected,
       approved_amount < claimed_amount AS is_partial, freight_amount > 0 AS freight_covered
FROM stl
