-- uses: polled_hours, ranked_bands, health_categories
WITH polls AS (
    SELECT location_id, datetime, fetch_id, $measures FROM polled_hours WHERE feed = 'live'
), sub_indices AS (
    SELECT fetch_id, pollutant, tie_rank,
           (i_hi - i_lo) / (c_hi - c_lo) * (amount / divisor - c_lo) + i_lo AS sub_index
    FROM (
        SELECT fetch_id, unnest($pollutant_names) AS measure_name, unnest([*$pollutants]) AS amount
        FROM polls
    ) JOIN ranked_bands USING (measure_name)
    WHERE amount / divisor BETWEEN c_lo AND c_hi
), largest AS (
    SELECT fetch_id, round_even(max(sub_index), 1) AS aqi,
           first(pollutant ORDER BY sub_index DESC, tie_rank) AS leader
    FROM sub_indices GROUP BY ALL
)
SELECT polls.*, aqi, coalesce(leader, 'N/A') AS dominant_pollutant,
       coalesce(label, 'No data') AS category
FROM polls LEFT JOIN largest USING (fetch_id)
LEFT JOIN health_categories ON aqi > above AND aqi <= up_to
