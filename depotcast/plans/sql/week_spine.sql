SELECT last_week - 7 * age::INT AS week_start_date
FROM (SELECT date_trunc('week', max(received_at))::DATE AS last_week FROM rental_requests),
     range(130) AS ages (age)
WHERE last_week IS NOT NULL
