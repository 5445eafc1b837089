-- The first stock row of every series, stripped but not yet range-checked.
SELECT * FROM (
    SELECT line_no,
           nullif(regexp_replace(sku_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS sku_id,
           nullif(regexp_replace(location_id,
               '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS location_id,
           on_hand_qty
    FROM inventory_snapshot
)
WHERE sku_id IS NOT NULL AND location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku_id, location_id ORDER BY line_no) = 1
