-- uses: serving_rows
SELECT location_id, datetime, len(tail)::INT AS seed_rows, $model_measures, hour, day, month,
       list_resize(tail, 24, tail[-1]) AS lags
FROM (
    SELECT * EXCLUDE (lags),
           list_reverse(
               list(aqi) OVER (PARTITION BY location_id ORDER BY datetime ROWS 23 PRECEDING)
           ) AS tail
    FROM serving_rows
)
