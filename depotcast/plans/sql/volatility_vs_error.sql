SELECT sku_id, cv, wape, nullif(corr(cv, wape) OVER (), 'NaN') AS correlation
FROM (
    SELECT sku_id, stddev_samp(units_requested) / avg(units_requested) AS cv
    FROM split_demand
    WHERE data_split = 'train'
    GROUP BY sku_id
    HAVING count(*) >= 2 AND avg(units_requested) > 0
)
JOIN (
    SELECT sku_id, sum(abs(residual)) / sum(units_requested) AS wape
    FROM residuals
    GROUP BY sku_id
    HAVING sum(units_requested) > 0
) USING (sku_id)
