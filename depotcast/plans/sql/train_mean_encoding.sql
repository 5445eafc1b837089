SELECT sku_id,
       count(*) FILTER (data_split = 'train') AS train_rows,
       avg(units_requested) FILTER (data_split = 'train') AS sku_train_avg_demand
FROM split_demand
GROUP BY sku_id
