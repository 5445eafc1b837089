SELECT location_id, location_name FROM first_location
