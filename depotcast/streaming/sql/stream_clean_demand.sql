SELECT * EXCLUDE (line_no), line_no
FROM first_demand
WHERE units_requested >= 0 AND production_count >= 0
