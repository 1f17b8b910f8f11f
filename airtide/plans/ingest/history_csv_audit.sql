-- uses: judged_lines
SELECT file_id, arg_min(location_id, line_id) AS location_id,
       (20 - len(list_intersect(any_value(names), $measure_names)))::INT AS absent_measures,
       count(*) FILTER (status = 'skipped') AS skipped_lines,
       count(*) FILTER (status = 'surplus_fields') AS surplus_lines,
       count(*) FILTER (status = 'bad_time') AS bad_time_lines,
       count(*) FILTER (status = 'accepted') AS accepted_lines,
       count(*) FILTER (status = 'accepted' AND len(fields) < len(names)) AS short_lines,
       accepted_lines - count(DISTINCT datetime) FILTER (status = 'accepted') AS repeated_times,
       sum(if(status = 'accepted', len([t FOR t IN texts IF t != '']) - list_count(numbers), 0))
           ::BIGINT AS coerced_values
FROM judged_lines GROUP BY file_id
