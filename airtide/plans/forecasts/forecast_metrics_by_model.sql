-- uses: scored_points
SELECT model_id, model_name, model_version, scores.* EXCLUDE (model_id)
FROM (
    SELECT model_id, count(*) AS pair_count, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
           CASE WHEN min(aqi) < max(aqi) THEN 1 - avg(error ** 2) / var_pop(aqi)
                ELSE (mae = 0)::DOUBLE END AS r2,
           100 * r2 AS r2_accuracy,
           CASE WHEN avg(aqi) != 0 THEN greatest(0, least(100, 100 * (1 - mae / avg(aqi)))) END
               AS accuracy
    FROM scored_points GROUP BY model_id
) scores LEFT JOIN model_versions USING (model_id)
