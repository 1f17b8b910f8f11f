SELECT location_id, (days // 31 + 1)::INT AS window_no,
       backfill_start + days::INT AS window_start,
       least(window_start + 30, backfill_end) AS window_end,
       (24 * (window_end - window_start + 1))::INT AS expected_hours
FROM (SELECT *, unnest(range(0, backfill_end - backfill_start, 31)) AS days FROM locations)
