WITH givers AS (
    SELECT sku_id, location_id, floor(on_hand_qty - reorder_point)::BIGINT AS amount,
           sum(amount) OVER (PARTITION BY sku_id ORDER BY amount DESC, location_id) AS up_to
    FROM dashboard_inventory_risk
    WHERE amount > 0
), takers AS (
    SELECT sku_id, location_id, reorder_qty_recommended AS amount,
           sum(amount) OVER (PARTITION BY sku_id
                             ORDER BY risk_status <> 'Critical', amount DESC, location_id) AS up_to
    FROM dashboard_inventory_risk
    WHERE amount > 0
)
SELECT sku_id, g.location_id AS from_location_id, t.location_id AS to_location_id,
       (least(g.up_to, t.up_to) - greatest(g.up_to - g.amount, t.up_to - t.amount))::BIGINT AS units
FROM givers AS g JOIN takers AS t USING (sku_id)
WHERE units > 0
