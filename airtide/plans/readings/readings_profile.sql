WITH cells AS (
    SELECT location_id, unnest($measure_names) AS measure_name, unnest([*$measures]) AS amount
    FROM readings
), classified AS (
    SELECT *, CASE WHEN isfinite(amount) THEN amount END AS finite FROM cells
)
SELECT measure_name, count(location_id) AS total_rows,
       count(location_id) - count(amount) AS null_rows,
       count(*) FILTER (isnan(amount)) AS nan_rows,
       count(*) FILTER (isinf(amount)) AS infinite_rows,
       count(finite) AS finite_rows, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_pop(finite) AS std_value,
       count(DISTINCT location_id) - count(DISTINCT location_id) FILTER (finite IS NOT NULL)
           AS empty_locations
FROM (SELECT unnest($measure_names) AS measure_name) LEFT JOIN classified USING (measure_name)
GROUP BY ALL
