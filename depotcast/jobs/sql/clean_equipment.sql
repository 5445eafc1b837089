SELECT * EXCLUDE (line_no) FROM first_equipment WHERE unit_cost > 0 AND lead_time_days > 0
