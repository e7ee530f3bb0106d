-- uses: attempts
SELECT * EXCLUDE (weather_problem, energy_problem, is_latest) FROM attempts WHERE is_latest
