-- Decoding the clean-topic encoding of the history gives the history back, times to the millisecond.
SELECT city, latitude, longitude, temperature_c, feels_like_c, temperature_min_c, temperature_max_c,
       humidity_pct, pressure_hpa, wind_speed_ms, wind_direction_deg, wind_gust_ms, precip_mm, rain_acc_mm,
       cloud_cover_pct, visibility_m,
       make_timestamp((epoch_us(event_time) // 1000) * 1000) AS event_time,
       make_timestamp((epoch_us(ingestion_time) // 1000) * 1000) AS ingestion_time
FROM observation_history
