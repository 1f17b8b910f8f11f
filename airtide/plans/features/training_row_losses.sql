-- uses: aqi_training_frame
WITH judged AS (
    SELECT location_id, datetime, r.aqi, complete, split, complete AND r.aqi IS NOT NULL AS usable,
           lag(datetime) OVER (PARTITION BY location_id, usable ORDER BY datetime) AS previous
    FROM indexed_readings r LEFT JOIN aqi_training_frame USING (location_id, datetime)
)
SELECT location_id, raw_rows, count(datetime) AS current_rows,
       count(datetime) - count(aqi) AS no_aqi_rows,
       count(aqi) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (usable AND split IS NULL) AS warmup_rows,
       count(*) FILTER (split = 'train') AS train_rows,
       count(*) FILTER (split = 'test') AS test_rows,
       max(datetime) FILTER (split = 'train') AS last_train_time,
       min(datetime) FILTER (split = 'test') AS first_test_time,
       count(split) FILTER (datetime > previous + INTERVAL 1 HOUR) AS bridged_rows
FROM (SELECT location_id, count(*) AS raw_rows FROM readings GROUP BY ALL)
LEFT JOIN judged USING (location_id)
GROUP BY ALL
