-- uses: response_hours
WITH last_positions AS (
    FROM response_hours
    QUALIFY hour_index = max(hour_index) OVER (PARTITION BY source, fetch_id, datetime)
)
SELECT * EXCLUDE (amounts), $amounts_as_columns
FROM (
    SELECT fetch_id, datetime, w.location_id, w.feed, w.fetched_at,
           map_concat(w.amounts, a.amounts) AS amounts
    FROM last_positions w JOIN last_positions a USING (fetch_id, datetime)
    WHERE w.source = 'weather' AND a.source = 'air'
)
