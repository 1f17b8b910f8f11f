-- uses: indexed_readings
WITH lagged AS (
    SELECT *, list_reverse(list(aqi) OVER earlier) AS lags
    FROM indexed_readings
    WHERE complete AND aqi IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY location_id ORDER BY datetime ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    )
)
SELECT location_id, datetime, aqi,
       CASE WHEN row_number() OVER (PARTITION BY location_id ORDER BY datetime)
                 <= 4 * count(*) OVER (PARTITION BY location_id) // 5
            THEN 'train' ELSE 'test' END AS split,
       $model_measures, hour, day, month, $lags_as_columns
FROM lagged WHERE len(lags) = 24
