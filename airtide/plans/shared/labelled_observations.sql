SELECT *,
       coalesce(
           last_value(weather IGNORE NULLS)
               OVER (PARTITION BY location_id ORDER BY datetime, observation_id),
           'nan'
       ) AS label
FROM observations
