-- uses: serving_rows, tree_nodes
WITH RECURSIVE served AS (
    SELECT model_id FROM model_versions SEMI JOIN model_trees USING (model_id)
    WHERE model_name = 'aqi_forest' ORDER BY model_version DESC, model_id DESC LIMIT 1
), examples AS MATERIALIZED (
    SELECT reading_id, location_id, datetime, aqi, [*$features] AS inputs FROM serving_rows
), walk AS (
    SELECT reading_id, tree_id, 0 AS node
    FROM examples, (FROM model_trees SEMI JOIN served USING (model_id))
    UNION ALL
    SELECT reading_id, tree_id, if(inputs[input] <= threshold, low_child, high_child)
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN examples USING (reading_id)
    WHERE low_child >= 0
)
SELECT location_id, datetime, aqi, model_id, avg(node_value) AS pred_aqi
FROM walk JOIN tree_nodes USING (tree_id, node) JOIN examples USING (reading_id)
WHERE low_child < 0 GROUP BY ALL
