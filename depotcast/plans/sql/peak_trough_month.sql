SELECT (SELECT month FROM monthly_seasonality WHERE is_peak) AS peak_month,
       (SELECT month FROM monthly_seasonality WHERE is_trough) AS trough_month
