SELECT d.*, equipment_category FROM clean_demand AS d JOIN clean_equipment USING (sku_id)
