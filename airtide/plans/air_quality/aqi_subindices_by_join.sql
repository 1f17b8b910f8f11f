-- uses: aqi_subindices
FROM aqi_subindices
