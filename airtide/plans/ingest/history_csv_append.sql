-- uses: history_csv_load
SELECT location_id, datetime, $measures, 'stored' AS origin FROM history_csv_load
UNION ALL
SELECT location_id, datetime, CASE WHEN isfinite($measures) THEN $measures END, 'appended'
FROM (FROM readings ANTI JOIN history_csv_load USING (location_id, datetime))
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY reading_id) = 1
