WITH best AS (
    SELECT model_name, model_id AS best_model_id, model_version AS best_version,
           model_kind AS best_kind, accuracy AS best_accuracy
    FROM model_versions WHERE isfinite(accuracy)
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY accuracy DESC, model_version, model_id
    ) = 1
)
FROM (
    SELECT model_name, count(*) AS version_count, max(model_version) AS latest_version,
           max(model_version) FILTER (model_id IN (SELECT model_id FROM model_trees))
               AS loadable_version
    FROM model_versions GROUP BY model_name
) LEFT JOIN best USING (model_name)
