-- uses: checked_responses
SELECT source, fetch_id, location_id, feed, fetched_at, reason
FROM checked_responses WHERE reason IS NOT NULL
