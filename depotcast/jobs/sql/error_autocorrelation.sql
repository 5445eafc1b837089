SELECT a.equipment_category, ((b.week_start_date - a.week_start_date) // 7)::INT AS lag_weeks,
       count(*) AS pairs,
       CASE WHEN count(DISTINCT a.residual) > 1 AND count(DISTINCT b.residual) > 1
            THEN corr(a.residual, b.residual) END AS autocorrelation
FROM residuals AS a JOIN residuals AS b USING (sku_id, location_id)
WHERE a.equipment_category IS NOT NULL AND b.week_start_date > a.week_start_date
  AND (b.week_start_date - a.week_start_date) % 7 = 0
GROUP BY ALL
