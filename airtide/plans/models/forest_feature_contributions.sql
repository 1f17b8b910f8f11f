-- uses: serving_rows, tree_nodes
WITH RECURSIVE served AS (
    SELECT model_id, count(*) AS trees, avg(node_value[1]) AS baseline
    FROM model_versions JOIN model_trees USING (model_id)
    WHERE model_name = 'aqi_forest'
    GROUP BY model_id, model_version ORDER BY model_version DESC, model_id DESC LIMIT 1
), examples AS MATERIALIZED (
    SELECT reading_id, location_id, [*$features] AS inputs FROM serving_rows
), walk AS (
    SELECT reading_id, tree_id, 0 AS node, NULL::INT AS tested, NULL::DOUBLE AS parent_value
    FROM examples, (FROM model_trees SEMI JOIN served USING (model_id))
    UNION ALL
    SELECT reading_id, tree_id, if(inputs[input] <= threshold, low_child, high_child),
           input, node_value
    FROM walk JOIN tree_nodes USING (tree_id, node) JOIN examples USING (reading_id)
    WHERE low_child >= 0
), credits AS (
    SELECT reading_id, tested, sum(node_value - parent_value) AS credit
    FROM walk JOIN tree_nodes USING (tree_id, node) GROUP BY ALL
), asked AS (
    SELECT reading_id, location_id, unnest(range(1, len(inputs) + 1)) AS tested FROM examples
)
SELECT location_id, ($feature_names)[tested] AS feature, model_id, count(*) AS row_count, baseline,
       avg(coalesce(credit, 0) / trees) AS mean_contribution,
       avg(abs(coalesce(credit, 0) / trees)) AS mean_abs_contribution
FROM asked LEFT JOIN credits USING (reading_id, tested), served
GROUP BY ALL
