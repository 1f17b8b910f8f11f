-- uses: current_readings, aqi_readings
SELECT location_id, datetime, datetime::DATE AS reading_date, reading_id, $measures,
       aqi, dominant_pollutant, category
FROM current_readings
JOIN aqi_readings USING (location_id, datetime)
JOIN (SELECT location_id, max(issued_at) AS issued_at FROM forecast_log GROUP BY ALL)
    USING (location_id)
WHERE reading_date = issued_at::DATE
