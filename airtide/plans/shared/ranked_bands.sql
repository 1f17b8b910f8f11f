SELECT *, list_position(['PM2.5', 'PM10', 'O3', 'NO2', 'SO2', 'CO'], pollutant) AS tie_rank
FROM aqi_breakpoints
