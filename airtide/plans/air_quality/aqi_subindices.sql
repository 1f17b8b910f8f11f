-- uses: current_readings
WITH measured AS (
    SELECT location_id, datetime,
           unnest($pollutant_names) AS measure_name, unnest([*$pollutants]) AS amount
    FROM current_readings
), scales AS (
    SELECT pollutant, measure_name, divisor, min(c_lo) AS bottom, max(c_hi) AS top
    FROM aqi_breakpoints GROUP BY ALL
), converted AS (
    SELECT *, amount / divisor AS c FROM measured JOIN scales USING (measure_name)
)
SELECT location_id, datetime, converted.pollutant, c AS concentration,
       CASE WHEN c IS NULL THEN 'missing' WHEN band_id IS NOT NULL THEN 'in_band'
            WHEN c < bottom THEN 'below' WHEN c > top THEN 'above' ELSE 'gap' END AS status,
       band_id, (i_hi - i_lo) / (c_hi - c_lo) * (c - c_lo) + i_lo AS sub_index
FROM converted
LEFT JOIN aqi_breakpoints band ON band.pollutant = converted.pollutant AND c BETWEEN c_lo AND c_hi
