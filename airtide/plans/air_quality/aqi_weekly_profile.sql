-- uses: aqi_readings
SELECT location_id, (isodow(datetime) - 1)::INT AS dow, hour(datetime)::INT AS hour,
       (isodow(datetime) > 5)::INT AS is_weekend,
       count(*) AS aqi_count, avg(aqi) AS mean_aqi, median(aqi) AS median_aqi
FROM aqi_readings WHERE aqi IS NOT NULL GROUP BY ALL
