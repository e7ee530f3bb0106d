-- uses: joined_rows
SELECT * EXCLUDE (weather_record_id, weather_folder, weather_at, energy_record_id, energy_folder, energy_at)
FROM joined_rows
