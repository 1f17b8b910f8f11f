-- uses: current_readings
SELECT location_id, datetime,
       row_number() OVER (PARTITION BY location_id ORDER BY datetime DESC)::INT AS recency,
       reading_id, $measures
FROM current_readings
QUALIFY recency <= 200
