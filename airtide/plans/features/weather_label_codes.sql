-- uses: labelled_observations
SELECT label AS weather, (row_number() OVER (ORDER BY label) - 1)::INT AS weather_code,
       count(*) AS row_count, count(*) - count(o.weather) AS filled_rows
FROM labelled_observations o GROUP BY label
