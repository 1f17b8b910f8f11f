-- uses: timely_hours, health_categories
WITH measured AS (
    SELECT location_id, datetime,
           unnest($pollutant_names) AS measure_name, unnest([*$pollutants]) AS amount
    FROM (
        FROM readings WHERE datetime <= inserted_at
        QUALIFY reading_id = max(reading_id) OVER (PARTITION BY location_id, datetime)
    )
), counted AS (
    SELECT location_id, datetime,
           round_even(max((i_hi - i_lo) / (c_hi - c_lo) * (amount / divisor - c_lo) + i_lo), 1) AS aqi
    FROM measured LEFT JOIN aqi_breakpoints band
        ON band.measure_name = measured.measure_name AND amount / divisor BETWEEN c_lo AND c_hi
    GROUP BY ALL
), hours AS (
    SELECT location_id, date_trunc('hour', datetime) AS hour_start, count(*) AS reading_count,
           avg(aqi) AS mean_aqi, max(aqi) AS max_aqi
    FROM counted GROUP BY ALL
)
SELECT h.*, coalesce(label, 'No data') AS category,
       p.reading_count AS published_reading_count, p.mean_aqi AS published_mean_aqi,
       p.max_aqi AS published_max_aqi, p.category AS published_category
FROM hours h
SEMI JOIN (FROM timely_hours WHERE is_closed) USING (location_id, hour_start)
LEFT JOIN (FROM timely_hours WHERE reading_count > 0) p USING (location_id, hour_start)
LEFT JOIN health_categories ON round(h.mean_aqi, 6) > above AND round(h.mean_aqi, 6) <= up_to
WHERE h.reading_count IS DISTINCT FROM p.reading_count OR h.max_aqi IS DISTINCT FROM p.max_aqi
   OR abs(h.mean_aqi - p.mean_aqi) > 1e-9
