SELECT equipment_category, count(*) AS sku_locations,
       count(*) FILTER (risk_status = 'Critical') AS critical_count,
       count(*) FILTER (risk_status = 'Reorder Now') AS reorder_now_count,
       count(*) FILTER (risk_status = 'OK') AS ok_count,
       sum(reorder_qty_recommended)::BIGINT AS total_units_to_reorder
FROM inventory_recommendations
SEMI JOIN loaded_equipment USING (sku_id)
SEMI JOIN loaded_locations USING (location_id)
GROUP BY ALL
