-- Earlier duplicate of every current claim.
WITH {published}
SELECT * FROM linkage
