-- uses: backfill_windows, joined_hours
WITH succeeded AS (
    SELECT fetch_id FROM checked_responses WHERE reason IS NULL GROUP BY ALL HAVING count(*) = 2
)
SELECT p.location_id, window_start, window_end, count(DISTINCT w.fetch_id) AS attempts,
       count(DISTINCT h.datetime) FILTER (
           minute(h.datetime) = 0 AND h.datetime::DATE BETWEEN window_start AND window_end
       ) AS landed_hours,
       CASE WHEN attempts = 0 THEN 'pending' WHEN count(s.fetch_id) = 0 THEN 'failed'
            WHEN landed_hours = expected_hours THEN 'done' ELSE 'incomplete' END AS status
FROM backfill_windows p
LEFT JOIN weather_responses w
    ON w.feed = 'archive' AND w.location_id = p.location_id
    AND start_date = window_start AND end_date = window_end
LEFT JOIN succeeded s ON s.fetch_id = w.fetch_id
LEFT JOIN joined_hours h ON h.fetch_id = w.fetch_id
GROUP BY p.location_id, window_start, window_end, expected_hours
