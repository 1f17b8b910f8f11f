-- uses: latest_forecast, health_categories
SELECT point_id, location_id, datetime, datetime::DATE AS forecast_date,
       ['Today', 'Tomorrow', 'Day After Tomorrow'][forecast_date - issued_at::DATE + 1]
           AS day_label,
       pred_aqi, coalesce(printf('%.1f', round_even(pred_aqi, 1)), 'N/A') AS aqi_text,
       coalesce(label, 'No data') AS category
FROM latest_forecast LEFT JOIN health_categories ON pred_aqi > above AND pred_aqi <= up_to
WHERE forecast_date - issued_at::DATE BETWEEN 0 AND 2
