SELECT 'category' AS dimension, equipment_category AS member,
       sum(units_requested)::BIGINT AS total_demand
FROM demand_with_category
WHERE equipment_category IS NOT NULL
GROUP BY equipment_category
UNION ALL
SELECT 'location', location_id, sum(units_requested)::BIGINT
FROM demand_with_category
GROUP BY location_id
