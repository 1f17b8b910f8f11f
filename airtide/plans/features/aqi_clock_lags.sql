-- uses: hourly_aqi, hour_grid
WITH known AS (
    SELECT location_id, hour_start, exact_aqi AS aqi FROM hourly_aqi WHERE exact_aqi IS NOT NULL
), filled AS (
    SELECT g.location_id, g.hour_start,
           CASE WHEN a.hour_start = g.hour_start THEN a.aqi
                ELSE a.aqi + (b.aqi - a.aqi) * epoch(g.hour_start - a.hour_start)
                                             / epoch(b.hour_start - a.hour_start) END AS aqi,
           a.hour_start < g.hour_start AS interpolated
    FROM hour_grid g
    ASOF JOIN known a ON g.location_id = a.location_id AND g.hour_start >= a.hour_start
    ASOF JOIN known b ON g.location_id = b.location_id AND g.hour_start <= b.hour_start
), lagged AS (
    SELECT *, sum(interpolated::INT) OVER (hours ROWS 24 PRECEDING)::INT AS interpolated_values,
           list_reverse(list(aqi) OVER (hours ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)) AS lags
    FROM filled WINDOW hours AS (PARTITION BY location_id ORDER BY hour_start)
)
SELECT location_id, hour_start, aqi, interpolated_values, $lags_as_columns
FROM lagged WHERE len(lags) = 24
