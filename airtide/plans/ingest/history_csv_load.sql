-- uses: judged_lines
SELECT location_id, datetime, line_id, $amounts_as_columns
FROM judged_lines WHERE status = 'accepted'
QUALIFY line_id = max(line_id) OVER (PARTITION BY location_id, datetime)
