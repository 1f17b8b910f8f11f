-- uses: joined_hours
SELECT *, min(fetch_id) OVER same_hour AS first_fetch_id
FROM (
    FROM joined_hours WHERE datetime <= fetched_at
    QUALIFY datetime = max(datetime) OVER (PARTITION BY fetch_id)
)
WINDOW same_hour AS (PARTITION BY feed, location_id, datetime)
QUALIFY fetch_id = max(fetch_id) OVER same_hour
