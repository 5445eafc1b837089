SELECT sku_id, avg(units_requested) AS mean_units, stddev_samp(units_requested) AS std_units,
       std_units / nullif(mean_units, 0) AS cv, equipment_name
FROM clean_demand JOIN clean_equipment USING (sku_id)
GROUP BY sku_id, equipment_name
ORDER BY round(cv, 9) DESC NULLS LAST, sku_id
LIMIT 10
