-- One customer row per id with the kept row's file name.
SELECT customer_id, customer_name, segment, email, regexp_extract(_source_file, '[^/]*$') AS source_file FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY customer_name ASC NULLS FIRST, segment ASC NULLS FIRST,
                               email ASC NULLS FIRST, regexp_extract(_source_file, '[^/]*$') ASC NULLS FIRST) AS rn
  FROM customers) t WHERE rn = 1
