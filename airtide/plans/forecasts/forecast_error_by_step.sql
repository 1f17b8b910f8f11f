-- uses: scored_points
SELECT date_trunc('month', issued_at)::DATE AS issue_month, step, count(*) AS pair_count,
       avg(error) AS bias, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
       max(abs(error)) AS max_abs_error
FROM scored_points GROUP BY ALL
