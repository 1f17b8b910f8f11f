-- uses: polled_hours, current_readings, history_csv_load
SELECT location_id, datetime, fetch_id, $measures,
       if(reading_id IS NULL, 'inserted', 'replaced') AS table_action,
       if(line_id IS NULL, first_fetch_id, NULL) AS csv_fetch_id
FROM polled_hours
LEFT JOIN (SELECT location_id, datetime, reading_id FROM current_readings)
    USING (location_id, datetime)
LEFT JOIN (SELECT location_id, datetime, line_id FROM history_csv_load)
    USING (location_id, datetime)
WHERE feed = 'live'
