SELECT low::INT AS bin_low, low::INT + 2 AS bin_high, count(units_requested) AS row_count
FROM range(0, 58, 2) AS bins (low)
LEFT JOIN demand_with_category
    ON units_requested BETWEEN low AND CASE WHEN low = 56 THEN 58 ELSE low + 1 END
GROUP BY low
