-- uses: checked_responses
WITH series AS (
    SELECT source, fetch_id, location_id, feed, fetched_at, times,
           unnest(names) AS measure, unnest(arrays[2:]) AS elements
    FROM checked_responses WHERE reason IS NULL
), cells AS (
    SELECT * EXCLUDE (times, elements), unnest(range(len(times)))::INT AS hour_index,
           unnest(times) AS datetime,
           trim(unnest(json_extract_string(elements, '$$[*]')), ' ') AS text
    FROM series
)
SELECT * EXCLUDE (measure, text),
       map_from_entries(list((
           measure,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                     AND isfinite(try_cast(text AS DOUBLE)) THEN text::DOUBLE END
       ))) AS amounts
FROM cells GROUP BY ALL
