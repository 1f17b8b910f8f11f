-- uses: aqi_readings
SELECT reading_date,
       row_number() OVER (PARTITION BY reading_date ORDER BY mean_aqi DESC, location_id)::INT
           AS day_rank,
       location_id, location_name, mean_aqi, aqi_count
FROM (
    SELECT datetime::DATE AS reading_date, location_id,
           round(avg(aqi), 6) AS mean_aqi, count(*) AS aqi_count
    FROM aqi_readings WHERE aqi IS NOT NULL GROUP BY ALL
) LEFT JOIN locations USING (location_id)
QUALIFY day_rank <= 10
