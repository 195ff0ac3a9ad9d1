-- Deterministic decision of every current claim.
WITH {published}
SELECT * FROM batch
