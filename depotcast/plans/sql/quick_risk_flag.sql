SELECT sku_id, equipment_name, equipment_category, lead_time_days, location_id, location_name,
       on_hand_qty, recent_avg_weekly_demand,
       recent_avg_weekly_demand * (lead_time_days / 7) AS lead_time_demand_estimate,
       if(on_hand_qty < lead_time_demand_estimate, 'Potential Risk', 'Likely OK') AS quick_risk_flag
FROM recent_demand_cover
JOIN clean_equipment USING (sku_id)
JOIN clean_location USING (location_id)
WHERE on_hand_qty IS NOT NULL
ORDER BY round(on_hand_qty - lead_time_demand_estimate, 9), sku_id, location_id
LIMIT 15
