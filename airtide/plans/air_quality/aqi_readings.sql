-- uses: aqi_subindices, ranked_bands, health_categories
WITH largest AS (
    SELECT location_id, datetime, round_even(max(sub_index), 1) AS aqi,
           first(band.pollutant ORDER BY sub_index DESC NULLS LAST, tie_rank) AS leader
    FROM aqi_subindices LEFT JOIN ranked_bands band USING (band_id)
    GROUP BY ALL
)
SELECT location_id, datetime, aqi,
       coalesce(leader, 'N/A') AS dominant_pollutant, coalesce(label, 'No data') AS category
FROM largest LEFT JOIN health_categories ON aqi > above AND aqi <= up_to
