WITH history AS (
    SELECT sku_id, units_requested,
           list(units_requested) OVER (PARTITION BY sku_id, location_id ORDER BY week_start_date
                                       ROWS BETWEEN 16 PRECEDING AND 1 PRECEDING) AS earlier
    FROM split_demand
    QUALIFY data_split = 'test' AND len(earlier) = 16
), misses AS (
    SELECT *, abs(units_requested - list_avg(earlier[-ma_weeks:])) AS miss
    FROM history, unnest([1, 2, 4, 8, 16]) AS lengths (ma_weeks)
)
SELECT equipment_category, ma_weeks, count(*) AS n_observations, avg(miss) AS mae,
       sum(miss) / nullif(sum(units_requested), 0) AS wape,
       row_number() OVER (PARTITION BY equipment_category ORDER BY mae, ma_weeks) = 1 AS is_best
FROM misses JOIN clean_equipment USING (sku_id)
WHERE equipment_category IS NOT NULL
GROUP BY equipment_category, ma_weeks
