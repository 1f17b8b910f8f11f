-- uses: aqi_readings
WITH dated AS (
    SELECT *, datetime::DATE AS reading_date FROM aqi_readings
), days AS (
    SELECT location_id, reading_date, count(*) AS reading_count, count(aqi) AS aqi_count,
           avg(aqi) AS mean_aqi, max(aqi) AS max_aqi,
           first(datetime ORDER BY aqi DESC, datetime) FILTER (aqi IS NOT NULL) AS peak_time
    FROM dated GROUP BY ALL
), leaders AS (
    SELECT location_id, reading_date, pollutant
    FROM dated
    JOIN (SELECT DISTINCT pollutant, tie_rank FROM ranked_bands) ON pollutant = dominant_pollutant
    GROUP BY location_id, reading_date, pollutant, tie_rank
    QUALIFY row_number() OVER (
        PARTITION BY location_id, reading_date ORDER BY count(*) DESC, tie_rank
    ) = 1
)
SELECT location_id, reading_date, reading_count, aqi_count, mean_aqi,
       coalesce(label, 'No data') AS category, max_aqi, peak_time,
       coalesce(pollutant, 'N/A') AS main_pollutant
FROM days LEFT JOIN leaders USING (location_id, reading_date)
LEFT JOIN health_categories ON round(mean_aqi, 6) > above AND round(mean_aqi, 6) <= up_to
