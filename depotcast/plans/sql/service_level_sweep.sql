SELECT service_level_pct, a.equipment_category,
       count(*) FILTER (risk_status = 'Critical') AS critical_count,
       count(*) FILTER (risk_status = 'Reorder Now') AS reorder_now_count,
       count(*) FILTER (risk_status = 'OK') AS ok_count,
       sum(reorder_qty_recommended)::BIGINT AS total_units_to_reorder,
       sum(reorder_qty_recommended * unit_cost) AS reorder_cost
FROM advice_per_service_level AS a JOIN clean_equipment USING (sku_id)
GROUP BY ALL
