-- uses: forecast_points, hourly_aqi
SELECT p.*, aqi, pred_aqi - aqi AS error
FROM forecast_points p
JOIN hourly_aqi h ON h.location_id = p.location_id AND hour_start = date_trunc('hour', datetime)
WHERE pred_aqi IS NOT NULL AND aqi IS NOT NULL
