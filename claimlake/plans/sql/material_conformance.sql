-- Conformance of coil and certificate against the governing spec.
WITH {published}
SELECT claim_id, cert_id, len(failures) = 0 AS conforms, failures AS nonconforming_properties FROM conf
