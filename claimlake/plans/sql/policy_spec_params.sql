-- Spec parameters of the latest policy document per grade, edition and region.
WITH {published}
SELECT * FROM spec_p
