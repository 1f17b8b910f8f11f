-- uses: scored_points
SELECT *,
       pair_count / sum(pair_count) OVER (PARTITION BY lead_day, actual_category) AS share_of_actual
FROM (
    SELECT ceil(step / 24)::INT AS lead_day, a.label AS actual_category,
           p.label AS predicted_category, count(*) AS pair_count
    FROM scored_points
    JOIN health_categories a ON aqi > a.above AND aqi <= a.up_to
    JOIN health_categories p ON pred_aqi > p.above AND pred_aqi <= p.up_to
    GROUP BY ALL
)
