SELECT sku_id, location_id, coalesce(c.on_hand_qty, s.on_hand_qty) AS on_hand_qty, counted_at,
       CASE WHEN c.on_hand_qty IS NULL THEN 'kept'
            WHEN s.on_hand_qty IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM clean_inventory AS s
FULL JOIN (FROM usable_counts WHERE age = 1) AS c USING (sku_id, location_id)
