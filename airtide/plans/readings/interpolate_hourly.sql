-- uses: resample_hourly
WITH cells AS (
    SELECT location_id, hour_start, unnest($measure_names) AS measure, unnest([*$measures]) AS own
    FROM resample_hourly
), neighbours AS (
    SELECT *, epoch(hour_start) AS t, if(own IS NULL, NULL, t) AS known,
           lag(own IGNORE NULLS) OVER series AS v0, lag(known IGNORE NULLS) OVER series AS t0,
           lead(own IGNORE NULLS) OVER series AS v1, lead(known IGNORE NULLS) OVER series AS t1
    FROM cells WINDOW series AS (PARTITION BY location_id, measure ORDER BY hour_start)
), hours AS (
    SELECT location_id, hour_start, (count(amount) - count(own))::INT AS filled_measures,
           map_from_entries(list((measure, amount))) AS amounts
    FROM (
        SELECT *, coalesce(own, v0 + (v1 - v0) * (t - t0) / (t1 - t0), v0) AS amount
        FROM neighbours
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts), $amounts_as_columns FROM hours
