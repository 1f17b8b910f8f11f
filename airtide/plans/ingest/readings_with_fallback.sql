-- uses: current_readings, history_csv_load
SELECT location_id, datetime, 'table' AS source, $measures FROM current_readings
UNION ALL
SELECT location_id, datetime, 'csv', $measures
FROM history_csv_load WHERE location_id NOT IN (SELECT location_id FROM current_readings)
