SELECT member AS equipment_category, total_demand,
       (rank() OVER (ORDER BY total_demand DESC))::INT AS demand_rank
FROM demand_totals
WHERE dimension = 'category'
