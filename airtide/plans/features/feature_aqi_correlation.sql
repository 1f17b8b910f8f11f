-- uses: aqi_training_frame
SELECT feature, count(aqi) AS row_count, avg(input) AS mean_value, stddev_pop(input) AS std_value,
       CASE WHEN min(input) < max(input) AND min(aqi) < max(aqi) THEN corr(input, aqi) END
           AS correlation
FROM (SELECT unnest($feature_names) AS feature)
LEFT JOIN (
    SELECT aqi, unnest($feature_names) AS feature, unnest([*$features]) AS input
    FROM aqi_training_frame
) USING (feature)
GROUP BY ALL
