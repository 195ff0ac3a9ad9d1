-- Analytics coil dimension.
WITH {published}
SELECT coil_id, heat_no, grade, product_line, coating_class, region, line, prod_date, ship_date, shipped_tonnage,
       unit_price, coating_supplier_id
FROM coils_ship
