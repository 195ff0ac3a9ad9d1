-- Warranty terms of the latest policy document per product, version and region.
WITH {published}
SELECT * FROM warranty_t
