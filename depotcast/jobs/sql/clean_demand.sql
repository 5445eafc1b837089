SELECT * EXCLUDE (line_no),
       production_count > 0 AS is_production_active,
       year(week_start_date)::INT AS year,
       quarter(week_start_date)::INT AS quarter,
       month(week_start_date)::INT AS month,
       weekofyear(week_start_date)::INT AS week_of_year
FROM first_demand
WHERE units_requested >= 0 AND production_count >= 0
