-- uses: serving_rows
SELECT location_id, datetime, aqi, $features FROM serving_rows
