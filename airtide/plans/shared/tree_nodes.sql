SELECT model_id, tree_id, unnest(range(len(feature)))::INT AS node,
       list_position($feature_names, unnest(feature)) AS input, unnest(threshold) AS threshold,
       unnest(low_child) AS low_child, unnest(high_child) AS high_child,
       unnest(node_value) AS node_value
FROM model_trees
