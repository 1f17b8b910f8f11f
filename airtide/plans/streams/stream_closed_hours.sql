-- uses: timely_hours
SELECT * EXCLUDE (is_closed) FROM timely_hours WHERE is_closed
