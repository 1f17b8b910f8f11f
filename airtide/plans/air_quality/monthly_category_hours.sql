-- uses: hourly_aqi, hour_grid
SELECT *, hour_count / sum(hour_count) OVER (PARTITION BY location_id, month_start) AS hour_share
FROM (
    SELECT location_id, date_trunc('month', hour_start)::DATE AS month_start,
           coalesce(label, 'No data') AS category, count(*) AS hour_count
    FROM hour_grid LEFT JOIN hourly_aqi USING (location_id, hour_start)
    LEFT JOIN health_categories ON aqi > above AND aqi <= up_to
    GROUP BY ALL
)
