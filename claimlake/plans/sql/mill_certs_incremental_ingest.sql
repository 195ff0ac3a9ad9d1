-- Every landed certificate row, appended once.
SELECT cert_id, coil_id, heat_no, cert_date, carbon_pct, manganese_pct, yield_mpa, tensile_mpa, elongation_pct,
       coating_adhesion_pass
FROM mill_test_certs
