-- uses: aqi_readings
WITH nearest AS (
    SELECT location_id, datetime, s.pollutant, tie_rank, coalesce(sub_index, i_hi) AS sub_index
    FROM aqi_subindices s
    ASOF JOIN ranked_bands band ON band.pollutant = s.pollutant AND s.concentration >= band.c_lo
), closed AS (
    SELECT location_id, datetime, round_even(max(sub_index), 1) AS closed_aqi,
           first(pollutant ORDER BY sub_index DESC, tie_rank) AS closed_pollutant
    FROM nearest GROUP BY ALL
)
SELECT location_id, datetime, aqi, category, closed_aqi, closed_pollutant, label AS closed_category
FROM aqi_readings JOIN closed USING (location_id, datetime)
JOIN health_categories ON closed_aqi > above AND closed_aqi <= up_to
WHERE aqi IS NULL OR closed_aqi > aqi
