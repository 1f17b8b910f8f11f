WITH landed AS (
    SELECT DISTINCT 'weather' AS source, *, $weather_measure_names AS names FROM weather_responses
    UNION ALL
    SELECT DISTINCT 'air', *, $air_measure_names FROM air_responses
), decoded AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS answer FROM landed
), opened AS (
    SELECT *, json_extract(answer, 'hourly') AS hourly FROM decoded
), split AS (
    SELECT *, [json_extract(hourly, name) FOR name IN ['time'] || names] AS arrays,
           [CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d')
                 THEN try_strptime(t, '%Y-%m-%dT%H:%M') END
            FOR t IN json_extract_string(hourly, '$$.time[*]')] AS times
    FROM opened
)
SELECT *,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(hourly) IS DISTINCT FROM 'OBJECT' THEN 'no_hourly'
            WHEN len([a FOR a IN arrays IF json_type(a) = 'ARRAY']) < len(arrays)
                THEN 'missing_array'
            WHEN list_unique([json_array_length(a) FOR a IN arrays]) > 1 THEN 'unequal_lengths'
            WHEN list_count(times) < len(times) THEN 'bad_time' END AS reason
FROM split
