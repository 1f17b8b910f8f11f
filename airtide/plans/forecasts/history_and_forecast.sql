-- uses: latest_forecast, serving_rows
SELECT 'actual' AS series, reading_id AS source_id, location_id, datetime, aqi
FROM serving_rows
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY datetime DESC) <= 200
UNION ALL
SELECT 'forecast', point_id, location_id, datetime, pred_aqi FROM latest_forecast
