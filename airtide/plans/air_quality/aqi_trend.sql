-- uses: serving_rows, hour_grid
WITH known AS (
    SELECT location_id, date_trunc('hour', datetime) AS hour_start, avg(aqi) AS aqi
    FROM serving_rows GROUP BY ALL
), filled AS (
    SELECT g.location_id, g.hour_start,
           CASE WHEN a.hour_start = g.hour_start THEN a.aqi
                ELSE a.aqi + (b.aqi - a.aqi) * epoch(g.hour_start - a.hour_start)
                                             / epoch(b.hour_start - a.hour_start) END AS aqi,
           a.hour_start < g.hour_start AS interpolated
    FROM hour_grid g
    ASOF JOIN known a ON g.location_id = a.location_id AND g.hour_start >= a.hour_start
    ASOF JOIN known b ON g.location_id = b.location_id AND g.hour_start <= b.hour_start
)
SELECT *, CASE WHEN count(*) OVER last_day = 24 THEN avg(aqi) OVER last_day END AS aqi_roll
FROM filled
WINDOW last_day AS (PARTITION BY location_id ORDER BY hour_start ROWS 23 PRECEDING)
