-- uses: forecast_points
FROM forecast_points QUALIFY issued_at = max(issued_at) OVER (PARTITION BY location_id)
