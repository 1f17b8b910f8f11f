-- uses: weather_label_codes
WITH clean AS (
    SELECT observation_id, location_id, datetime, weather_code,
           CASE WHEN isfinite($observed_measures) THEN $observed_measures END,
           CASE WHEN isfinite($pollutants) THEN $pollutants END
    FROM labelled_observations JOIN weather_label_codes codes ON codes.weather = label
)
SELECT observation_id, location_id, datetime,
       last_value($observed_measures IGNORE NULLS)
           OVER (PARTITION BY location_id ORDER BY datetime, observation_id),
       weather_code, coalesce($pollutants, avg($pollutants) OVER ()),
       hour(datetime)::INT AS hour, day(datetime)::INT AS day, month(datetime)::INT AS month,
       (isodow(datetime) - 1)::INT AS dow, (isodow(datetime) > 5)::INT AS is_weekend
FROM clean
