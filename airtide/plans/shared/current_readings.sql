SELECT location_id, datetime, reading_id, inserted_at,
       CASE WHEN isfinite($measures) THEN $measures END
FROM readings
WHERE datetime IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY reading_id DESC) = 1
