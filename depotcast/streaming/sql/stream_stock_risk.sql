SELECT sku_id, location_id, counted_at, c.on_hand_qty,
       CASE WHEN c.on_hand_qty < safety_stock THEN 'Critical'
            WHEN c.on_hand_qty < reorder_point THEN 'Reorder Now'
            ELSE 'OK' END AS risk_status,
       r.risk_status AS planned_status,
       count(*) FILTER (c.on_hand_qty < safety_stock) OVER (PARTITION BY sku_id, location_id)
           AS critical_counts
FROM usable_counts AS c JOIN inventory_recommendations AS r USING (sku_id, location_id)
QUALIFY age = 1
