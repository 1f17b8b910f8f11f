-- uses: score_stored_forest
FROM score_stored_forest
