-- uses: timely_hours
SELECT * EXCLUDE (is_closed, late_rows) FROM timely_hours WHERE NOT is_closed AND reading_count > 0
