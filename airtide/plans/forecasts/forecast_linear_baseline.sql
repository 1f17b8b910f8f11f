-- uses: serving_rows
WITH RECURSIVE path AS (
    SELECT location_id, 0 AS step, max(datetime) AS datetime,
           CASE WHEN min(aqi_lag_1) < max(aqi_lag_1) THEN regr_slope(aqi, aqi_lag_1) ELSE 0 END
               AS slope,
           avg(aqi) - slope * avg(aqi_lag_1) AS intercept, arg_max(aqi, datetime) AS pred_aqi
    FROM serving_rows GROUP BY location_id
    UNION ALL
    SELECT location_id, step + 1, datetime + INTERVAL 1 HOUR, slope, intercept,
           intercept + slope * pred_aqi
    FROM path WHERE step < 72
)
FROM path WHERE step > 0
