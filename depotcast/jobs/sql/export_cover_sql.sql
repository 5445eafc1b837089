WITH loaded AS (
    SELECT * FROM clean_demand
    JOIN loaded_equipment USING (sku_id)
    JOIN loaded_locations USING (location_id)
    WHERE season IS NOT NULL
), recent AS (
    SELECT sku_id, equipment_name, equipment_category, lead_time_days, location_id, location_name,
           on_hand_qty, avg(units_requested) AS recent_avg_weekly_demand
    FROM loaded JOIN clean_inventory USING (sku_id, location_id)
    WHERE week_start_date > (SELECT max(week_start_date) - 84 FROM loaded)
    GROUP BY ALL
)
SELECT *, on_hand_qty / nullif(recent_avg_weekly_demand, 0) AS weeks_of_cover,
       recent_avg_weekly_demand * (lead_time_days / 7) AS lead_time_demand_estimate,
       if(on_hand_qty < lead_time_demand_estimate, 'Potential Risk', 'Likely OK') AS quick_risk_flag
FROM recent
