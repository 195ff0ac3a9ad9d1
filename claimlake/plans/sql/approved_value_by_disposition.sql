-- Approved value by disposition, product and region.
WITH {published}
SELECT disposition, product, region, CAST(sum(approved_amount) AS DECIMAL(28, 2)) AS approved_amount FROM fact GROUP BY ALL
