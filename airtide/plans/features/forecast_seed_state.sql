-- uses: seeds
SELECT * EXCLUDE (lags), $lags_as_columns
FROM seeds
QUALIFY datetime = max(datetime) OVER (PARTITION BY location_id)
