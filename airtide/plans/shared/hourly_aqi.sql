-- uses: aqi_readings
SELECT location_id, date_trunc('hour', datetime) AS hour_start,
       avg(aqi) AS exact_aqi, round(avg(aqi), 6) AS aqi
FROM aqi_readings GROUP BY ALL
