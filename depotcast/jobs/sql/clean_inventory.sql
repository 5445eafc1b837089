SELECT sku_id, location_id, on_hand_qty FROM first_inventory WHERE on_hand_qty >= 1
