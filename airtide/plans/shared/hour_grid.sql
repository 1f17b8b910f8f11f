SELECT location_id,
       unnest(generate_series(
           date_trunc('hour', min(datetime)), date_trunc('hour', max(datetime)), INTERVAL 1 HOUR
       )) AS hour_start
FROM readings GROUP BY location_id
