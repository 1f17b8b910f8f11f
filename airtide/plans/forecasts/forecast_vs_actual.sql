-- uses: latest_forecast, aqi_trend
SELECT point_id, p.location_id, step, datetime, pred_aqi, aqi AS actual_aqi,
       pred_aqi - aqi AS forecast_error
FROM latest_forecast p
LEFT JOIN aqi_trend t ON t.location_id = p.location_id AND hour_start = date_trunc('hour', datetime)
