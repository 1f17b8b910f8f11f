-- uses: checked_responses
WITH sides AS (
    SELECT source, fetch_id, location_id, if(reason IS NULL, 'usable', 'unusable') AS state,
           if(reason IS NULL, times, []) AS times
    FROM checked_responses
), fetches AS (
    SELECT fetch_id, coalesce(w.location_id, a.location_id) AS location_id,
           coalesce(w.state, 'absent') AS weather_state, coalesce(a.state, 'absent') AS air_state,
           coalesce(w.times, []) AS weather, coalesce(a.times, []) AS air
    FROM (FROM sides WHERE source = 'weather') w
    FULL JOIN (FROM sides WHERE source = 'air') a USING (fetch_id)
), matches AS (
    SELECT fetch_id, count(*) AS joined_rows
    FROM (SELECT fetch_id, unnest(weather) AS time FROM fetches)
    JOIN (SELECT fetch_id, unnest(air) AS time FROM fetches) USING (fetch_id, time)
    GROUP BY ALL
)
SELECT fetch_id, location_id, weather_state, air_state,
       len(weather) AS weather_rows, len(air) AS air_rows,
       len(list_intersect(weather, air)) AS shared_hours,
       len(list_distinct(weather)) - shared_hours AS weather_only,
       len(list_distinct(air)) - shared_hours AS air_only,
       coalesce(joined_rows, 0) AS joined_rows
FROM fetches LEFT JOIN matches USING (fetch_id)
