-- uses: newest_weather, temperature_bands
WITH stated AS (
    SELECT * FROM settled_demand QUALIFY row_number() OVER (PARTITION BY region_id, date ORDER BY record_id DESC) = 1
), weather AS (
    SELECT region_id, day AS date, sum(round(temp_mean_f * 1e6)) / count(*) / 1e6 AS temp_f
    FROM newest_weather JOIN region_map USING (city)
    WHERE temp_mean_f BETWEEN -60 AND 140
    GROUP BY ALL
), days AS (
    SELECT region_id, hourly_mwh, (SELECT arg_max(band, from_f) FROM temperature_bands WHERE from_f <= temp_f) AS temp_band
    FROM stated JOIN weather USING (region_id, date)
    WHERE len(hourly_mwh) = 24 AND len(list_filter(hourly_mwh, lambda mwh: mwh > 0 AND mwh <= 500000)) = 24
)
SELECT region_id, temp_band, hour::INTEGER AS hour_of_day, count(*) AS days, avg(hourly_mwh[hour + 1]) AS mean_mwh,
       avg(hourly_mwh[hour + 1] / list_avg(hourly_mwh)) AS load_index,
       count(*) FILTER (list_position(hourly_mwh, list_max(hourly_mwh)) = hour + 1) AS peak_days
FROM (SELECT *, unnest(range(24)) AS hour FROM days)
GROUP BY ALL
