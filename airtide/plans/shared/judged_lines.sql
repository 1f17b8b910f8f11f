WITH headed AS (
    SELECT *, min(line_id) OVER file AS header_id, arg_min(line_text, line_id) OVER file AS header
    FROM history_lines WINDOW file AS (PARTITION BY file_id)
), split AS (
    SELECT *, [trim(f, ' ') FOR f IN string_split(header, ',')] AS names,
           [trim(f, ' ') FOR f IN string_split(line_text, ',')] AS fields
    FROM headed
), picked AS (
    SELECT *, fields[list_position(names, 'datetime')] AS time_text,
           [fields[list_position(names, m)] FOR m IN $measure_names] AS texts
    FROM split
), parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d( \d\d:|T)\d\d:\d\d')
                THEN try_strptime(time_text, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M'])
           END AS datetime,
           [CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(try_cast(t AS DOUBLE)) THEN t::DOUBLE END
            FOR t IN texts] AS numbers
    FROM picked
)
SELECT *, map($measure_names, numbers) AS amounts,
       CASE WHEN line_id = header_id THEN 'header'
            WHEN trim(line_text, ' ') = '' OR line_text = header THEN 'skipped'
            WHEN len(fields) > len(names) THEN 'surplus_fields'
            WHEN datetime IS NULL THEN 'bad_time' ELSE 'accepted' END AS status
FROM parsed
