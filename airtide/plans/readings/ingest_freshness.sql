WITH inserts AS (
    SELECT location_id, datetime, reading_id, inserted_at, count(*) AS copies,
           count(*) OVER (PARTITION BY location_id, datetime) AS versions,
           epoch_us(inserted_at) - epoch_us(datetime) AS delay
    FROM readings GROUP BY location_id, datetime, reading_id, inserted_at
)
SELECT location_id, coalesce(sum(copies), 0)::BIGINT AS delivered_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       count(reading_id) - count(datetime) AS keyless_rows,
       count(DISTINCT datetime) AS stored_keys,
       count(DISTINCT datetime) FILTER (versions > 1) AS revised_keys,
       min(datetime) AS first_reading, max(datetime) AS last_reading,
       max(inserted_at) AS last_insert, count(*) FILTER (delay > 3600e6) AS late_rows,
       floor(max(delay) / 1e6)::BIGINT AS max_delay_seconds
FROM locations FULL JOIN inserts USING (location_id)
GROUP BY ALL
