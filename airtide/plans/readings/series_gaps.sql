SELECT location_id, present + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', present, next) - 1 AS missing_hours
FROM (
    SELECT *, lead(present) OVER (PARTITION BY location_id ORDER BY present) AS next
    FROM (SELECT DISTINCT location_id, date_trunc('hour', datetime) AS present FROM readings)
)
WHERE missing_hours > 0
