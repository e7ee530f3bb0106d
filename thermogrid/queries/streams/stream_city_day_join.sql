-- uses: joined_rows
SELECT DISTINCT weather_record_id, energy_record_id, city, date, temp_mean_f, avg_demand_mwh,
       greatest(weather_at, energy_at) AS matched_at
FROM joined_rows
WHERE abs(epoch_us(weather_at) - epoch_us(energy_at)) <= 48 * 3600 * 1e6
