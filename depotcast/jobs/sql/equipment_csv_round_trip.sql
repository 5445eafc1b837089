SELECT * FROM clean_equipment
