-- uses: current_readings
SELECT location_id, datetime,
       (list_count([*$pollutants]) - own_pollutants)::INT AS mean_filled,
       (list_count([*$other_measures]) - own_others)::INT AS forward_filled,
       $weather_measures, $air_measures
FROM (
    SELECT location_id, datetime,
           list_count([*$pollutants]) AS own_pollutants,
           list_count([*$other_measures]) AS own_others,
           coalesce($pollutants, avg($pollutants) OVER ()),
           last_value($other_measures IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY datetime)
    FROM current_readings
)
