-- uses: aqi_training_frame, tree_nodes
WITH RECURSIVE examples AS MATERIALIZED (
    SELECT row_number() OVER () AS example, aqi, [*$features] AS inputs
    FROM aqi_training_frame WHERE split = 'test'
), walk AS (
    SELECT example, tree_id, 0 AS node FROM examples, model_trees
    UNION ALL
    SELECT example, tree_id, if(inputs[input] <= threshold, low_child, high_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN examples USING (example)
    WHERE low_child >= 0
), errors AS (
    SELECT model_id, example, aqi, avg(node_value) - aqi AS error
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN examples USING (example)
    WHERE low_child < 0 GROUP BY model_id, example, aqi
), scores AS (
    SELECT model_id, count(*) AS test_rows, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
           CASE WHEN min(aqi) < max(aqi) THEN 1 - avg(error ** 2) / var_pop(aqi)
                ELSE (mae = 0)::DOUBLE END AS r2,
           CASE WHEN avg(aqi) != 0 THEN greatest(0, least(100, 100 * (1 - mae / avg(aqi)))) END
               AS accuracy
    FROM errors GROUP BY model_id
)
SELECT model_id, model_name, model_version, scores.* EXCLUDE (model_id),
       row_number() OVER (ORDER BY scores.accuracy DESC NULLS LAST, model_id) = 1 AS is_best
FROM scores JOIN model_versions USING (model_id)
