-- uses: lagged_readings
WITH filled AS (
    SELECT location_id, datetime, (45 - list_count(own))::INT AS filled_features,
           [coalesce([v FOR v IN own[:i] IF v IS NOT NULL][-1], 0) FOR i IN range(1, 46)] AS inputs
    FROM (SELECT location_id, datetime, [*$features] AS own FROM lagged_readings)
)
SELECT * REPLACE (hour::INT AS hour, day::INT AS day, month::INT AS month)
FROM (SELECT * EXCLUDE (inputs), $inputs_as_columns FROM filled)
