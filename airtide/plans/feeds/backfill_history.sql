-- uses: joined_hours
SELECT location_id, datetime, fetch_id, $measures
FROM joined_hours WHERE feed = 'archive'
QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY location_id, datetime)
