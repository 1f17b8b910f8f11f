SELECT DISTINCT * REPLACE (CASE WHEN isfinite(pred_aqi) THEN pred_aqi END AS pred_aqi)
FROM forecast_log
