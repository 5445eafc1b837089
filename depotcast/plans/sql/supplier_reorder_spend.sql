SELECT supplier, count(*) AS order_lines, count(DISTINCT sku_id) AS skus,
       count(*) FILTER (risk_status = 'Critical') AS critical_lines,
       sum(reorder_qty_recommended)::BIGINT AS total_units,
       sum(reorder_qty_recommended * unit_cost) AS total_cost,
       max(e.lead_time_days) AS max_lead_time_days
FROM inventory_recommendations JOIN clean_equipment AS e USING (sku_id)
WHERE reorder_qty_recommended > 0
GROUP BY supplier
