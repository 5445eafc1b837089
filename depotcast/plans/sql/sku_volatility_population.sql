-- `spread` is the deviation times the number of rows, from exact whole-number sums.
SELECT sku_id, equipment_name,
       floor(100 * total / n + 0.5) / 100 AS mean_weekly_demand,
       floor(100 * spread / n + 0.5) / 100 AS stddev_weekly_demand,
       floor(100 * spread / nullif(total, 0) + 0.5) / 100 AS coefficient_of_variation
FROM (
    SELECT sku_id, count(*) AS n, sum(units_requested) AS total,
           sqrt(n * sum(units_requested::HUGEINT * units_requested) - total * total) AS spread
    FROM clean_demand
    GROUP BY sku_id
)
JOIN clean_equipment USING (sku_id)
ORDER BY coefficient_of_variation DESC NULLS LAST, sku_id
LIMIT 10
