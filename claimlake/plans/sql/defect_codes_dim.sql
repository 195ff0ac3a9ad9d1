-- One defect row per code: first by description then process step, NULLs first.
SELECT defect_code, description, process_step FROM (
  SELECT *, row_number() OVER (PARTITION BY defect_code
    ORDER BY description ASC NULLS FIRST, process_step ASC NULLS FIRST) AS rn
  FROM defect_codes
) t WHERE rn = 1
