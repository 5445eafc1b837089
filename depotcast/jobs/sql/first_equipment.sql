-- The first row of every SKU, stripped but not yet range-checked.
SELECT * FROM (
    SELECT line_no,
           nullif(regexp_replace(sku_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
           nullif(regexp_replace(equipment_name,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS equipment_name,
           nullif(regexp_replace(equipment_category,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS equipment_category,
           CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost,
           nullif(regexp_replace(supplier,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS supplier,
           lead_time_days,
           CASE WHEN isfinite(popularity_factor) THEN popularity_factor END AS popularity_factor
    FROM dim_equipment
)
WHERE sku_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY line_no) = 1
