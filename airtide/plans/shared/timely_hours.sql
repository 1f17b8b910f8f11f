-- uses: health_categories
WITH judged AS (
    SELECT DISTINCT *, date_trunc('hour', datetime) AS hour_start,
           hour_start + INTERVAL 13 HOUR AS deadline, inserted_at >= deadline AS is_late
    FROM readings WHERE datetime <= inserted_at
), measured AS (
    SELECT reading_id, unnest($pollutant_names) AS measure_name, unnest([*$pollutants]) AS amount
    FROM (
        FROM judged WHERE NOT is_late
        QUALIFY reading_id = max(reading_id) OVER (PARTITION BY location_id, datetime)
    )
), counted AS (
    SELECT reading_id AS counted_id,
           round_even(max((i_hi - i_lo) / (c_hi - c_lo) * (amount / divisor - c_lo) + i_lo), 1) AS aqi
    FROM measured LEFT JOIN aqi_breakpoints band
        ON band.measure_name = measured.measure_name AND amount / divisor BETWEEN c_lo AND c_hi
    GROUP BY ALL
), hours AS (
    SELECT location_id, hour_start, count(counted_id) AS reading_count, avg(aqi) AS mean_aqi,
           max(aqi) AS max_aqi, count(*) FILTER (is_late) AS late_rows,
           min(deadline) <= (SELECT max(datetime) FROM judged WHERE NOT is_late) AS is_closed
    FROM judged LEFT JOIN counted ON counted_id = reading_id
    GROUP BY location_id, hour_start
)
SELECT hours.* EXCLUDE (late_rows), coalesce(label, 'No data') AS category, late_rows
FROM hours
LEFT JOIN health_categories ON round(mean_aqi, 6) > above AND round(mean_aqi, 6) <= up_to
