-- uses: current_readings
FROM current_readings
