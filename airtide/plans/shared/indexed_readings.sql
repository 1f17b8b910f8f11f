-- uses: current_readings, aqi_readings
SELECT *, list_count([*$measures]) = 20 AS complete,
       hour(datetime)::INT AS hour, day(datetime)::INT AS day, month(datetime)::INT AS month
FROM current_readings JOIN aqi_readings USING (location_id, datetime)
