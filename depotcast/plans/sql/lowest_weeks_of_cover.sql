SELECT sku_id, equipment_name, location_id, location_name, on_hand_qty,
       floor(100 * units / recent_weeks + 0.5) / 100 AS recent_avg_weekly_demand,
       floor(100 * on_hand_qty * recent_weeks / nullif(units, 0) + 0.5) / 100 AS weeks_of_cover
FROM (
    SELECT sku_id, location_id, on_hand_qty, recent_weeks,
           round(recent_avg_weekly_demand * recent_weeks) AS units
    FROM recent_demand_cover
    WHERE on_hand_qty IS NOT NULL
)
JOIN clean_equipment USING (sku_id)
JOIN clean_location USING (location_id)
ORDER BY weeks_of_cover NULLS FIRST, sku_id, location_id
LIMIT 15
