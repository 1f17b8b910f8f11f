-- uses: current_readings, hour_grid
SELECT g.location_id, hour_start, count(datetime) AS reading_count, avg($measures)
FROM hour_grid g
LEFT JOIN current_readings r
    ON r.location_id = g.location_id AND date_trunc('hour', datetime) = hour_start
GROUP BY ALL
