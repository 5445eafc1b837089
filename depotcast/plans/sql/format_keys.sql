SELECT 'equipment' AS dimension, sku_id AS source_id,
       row_number() OVER (ORDER BY line_no) AS ordinal,
       printf('SKU-%03d', ordinal) AS formatted_key
FROM first_equipment SEMI JOIN clean_equipment USING (sku_id)
UNION ALL
SELECT 'location', location_id, row_number() OVER (ORDER BY line_no) AS ordinal,
       printf('LOC-%02d', ordinal)
FROM first_location
