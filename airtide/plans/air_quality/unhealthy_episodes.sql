-- uses: hourly_aqi
SELECT location_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour,
       count(*) AS hour_count, max(aqi) AS peak_aqi,
       first(hour_start ORDER BY aqi DESC, hour_start) AS peak_hour, avg(aqi) AS mean_aqi
FROM (
    SELECT *,
           hour_start - to_hours(row_number() OVER (PARTITION BY location_id ORDER BY hour_start))
               AS run
    FROM hourly_aqi WHERE aqi > 150
)
GROUP BY location_id, run
