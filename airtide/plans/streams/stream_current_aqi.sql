-- uses: indexed_readings
SELECT location_id, datetime, reading_id, aqi, dominant_pollutant, category,
       coalesce(color, '#34495E') AS color
FROM indexed_readings LEFT JOIN category_colors USING (category)
QUALIFY datetime = max(datetime) OVER (PARTITION BY location_id)
