-- uses: scored_points
SELECT location_id, datetime::DATE AS forecast_date, count(*) AS pair_count,
       avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse
FROM scored_points GROUP BY ALL
