-- uses: forecast_points, health_categories
SELECT days.*, coalesce(label, 'No data') AS category, coalesce(color, '#34495E') AS color
FROM (
    SELECT location_id, issued_at, datetime::DATE AS forecast_date,
           (datetime::DATE - issued_at::DATE)::INT AS day_offset,
           count(pred_aqi) AS forecast_hours, avg(pred_aqi) AS avg_pred_aqi
    FROM forecast_points GROUP BY ALL
) days
LEFT JOIN health_categories ON round(avg_pred_aqi, 6) > above AND round(avg_pred_aqi, 6) <= up_to
LEFT JOIN category_colors colors ON colors.category = coalesce(label, 'No data')
