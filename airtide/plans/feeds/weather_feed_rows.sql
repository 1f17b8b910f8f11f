-- uses: response_hours
SELECT fetch_id, hour_index, location_id, feed, datetime, $weather_measures
FROM (SELECT *, $amounts_as_columns FROM response_hours WHERE source = 'weather')
