-- uses: current_readings, history_csv_load
WITH compared AS (
    SELECT location_id, datetime, line_id, reading_id,
           CASE WHEN line_id IS NOT NULL AND reading_id IS NOT NULL THEN list_filter(
               $measure_names, lambda name, i: in_csv[i] IS DISTINCT FROM in_table[i]
           ) END AS differences
    FROM (SELECT location_id, datetime, line_id, [*$measures] AS in_csv FROM history_csv_load)
    FULL JOIN (
        SELECT location_id, datetime, reading_id, [*$measures] AS in_table
        FROM current_readings WHERE location_id IN (SELECT location_id FROM history_csv_load)
    ) USING (location_id, datetime)
)
SELECT location_id, datetime,
       CASE WHEN reading_id IS NULL THEN 'csv_only' WHEN line_id IS NULL THEN 'table_only'
            ELSE 'differs' END AS status,
       len(differences)::INT AS differing_measures, differences[1] AS first_difference,
       line_id, reading_id
FROM compared WHERE len(differences) IS DISTINCT FROM 0
