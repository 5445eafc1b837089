-- How long the stock on the shelves lasts at the pace of the last twelve weeks.
-- Run it over a published star schema: depotcast sql OUTPUT --file stock_cover.sql --csv FOLDER

-- Weeks without a row do not count as zeros.
CREATE OR REPLACE TEMPORARY VIEW stock_cover AS
WITH recent AS (
    SELECT sku_id, location_id, avg(units_requested) AS recent_avg_weekly_demand
    FROM fact_demand_weekly
    WHERE week_start_date > (SELECT date_sub(max(week_start_date), 84) FROM fact_demand_weekly)
    GROUP BY ALL
)
SELECT sku_id, equipment_name, equipment_category, lead_time_days, location_id, location_name,
       on_hand_qty, recent_avg_weekly_demand,
       try_divide(on_hand_qty, recent_avg_weekly_demand) AS weeks_of_cover,
       recent_avg_weekly_demand * (lead_time_days / 7) AS lead_time_demand_estimate,
       if(on_hand_qty < lead_time_demand_estimate, 'Potential Risk', 'Likely OK') AS quick_risk_flag
FROM recent
JOIN inventory_snapshot USING (sku_id, location_id)
JOIN dim_equipment USING (sku_id)
JOIN dim_location USING (location_id);

-- Which series would run out before an order placed today arrives? The shortest come first.
FROM stock_cover ORDER BY on_hand_qty - lead_time_demand_estimate, sku_id, location_id;

-- Which fifteen series that are in demand have the fewest weeks of stock?
FROM stock_cover ORDER BY weeks_of_cover NULLS LAST, sku_id, location_id LIMIT 15;
