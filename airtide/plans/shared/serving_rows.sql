-- uses: lagged_readings
FROM lagged_readings WHERE complete AND aqi IS NOT NULL AND list_count(lags) = 24
