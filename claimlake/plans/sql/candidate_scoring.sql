-- Scores of every candidate run row against gold.
WITH {published}
SELECT * FROM scores
