-- uses: series_gaps, joined_hours, history_csv_load
WITH absent AS (
    SELECT location_id, unnest(generate_series(gap_start, gap_end, INTERVAL 1 HOUR)) AS datetime
    FROM series_gaps
), candidates AS (
    SELECT location_id, datetime, 'response' AS source, fetch_id AS source_id, $measures
    FROM joined_hours WHERE datetime <= fetched_at
    UNION ALL
    SELECT location_id, datetime, 'csv', line_id, $measures FROM history_csv_load
), winners AS (
    FROM (SELECT *, list_count([*$measures]) AS known FROM candidates) WHERE known > 0
    QUALIFY row_number() OVER (
        PARTITION BY location_id, datetime ORDER BY source = 'csv', source_id DESC
    ) = 1
)
SELECT location_id, datetime, coalesce(source, 'none') AS source, source_id, $measures
FROM absent LEFT JOIN winners USING (location_id, datetime)
