-- uses: polled_hours
SELECT location_id, strftime(datetime, '%Y-%m-%d %H:%M:%S') AS datetime_key, fetch_id, $measures,
       first_fetch_id AS csv_fetch_id
FROM polled_hours WHERE feed = 'same_day'
