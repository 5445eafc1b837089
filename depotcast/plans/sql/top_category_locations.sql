SELECT equipment_category, location_name, sum(units_requested)::BIGINT AS total_demand
FROM demand_with_category JOIN clean_location USING (location_id)
WHERE equipment_category IS NOT NULL AND location_name IS NOT NULL
GROUP BY ALL
ORDER BY total_demand DESC, equipment_category, location_name
LIMIT 5
