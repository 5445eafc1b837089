SELECT month, avg(units_requested) AS avg_units,
       row_number() OVER (ORDER BY avg_units DESC, month) = 1 AS is_peak,
       row_number() OVER (ORDER BY avg_units, month) = 1 AS is_trough
FROM demand_with_category
GROUP BY month
