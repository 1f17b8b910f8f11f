-- uses: indexed_readings
SELECT *, $lags_as_columns
FROM (
    SELECT *, list_reverse(list(aqi) OVER earlier) AS lags
    FROM indexed_readings
    WINDOW earlier AS (
        PARTITION BY location_id ORDER BY datetime ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING
    )
)
