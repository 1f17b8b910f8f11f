-- uses: resample_hourly
FROM resample_hourly WHERE reading_count > 0
