SELECT model, count(e) AS n_observations, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
       sum(abs(e)) / nullif(sum(units_requested), 0) AS wape
FROM (VALUES ('Naive (last week)', 1), ('4-week Moving Average', 4)) AS models (model, weeks)
LEFT JOIN (
    SELECT 1 AS weeks, units_requested, units_requested - naive_forecast AS e
    FROM backtest_predictions
    UNION ALL SELECT 4, units_requested, units_requested - ma4_forecast FROM backtest_predictions
) USING (weeks)
GROUP BY model
