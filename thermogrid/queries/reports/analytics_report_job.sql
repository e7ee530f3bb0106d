-- uses: demand_ranking, days_by_temperature, city_profile, extreme_weather_days, city_profile_rounded, seasonal_demand, top_extreme_days, annual_demand
SELECT 'demand_ranking' AS report, count(*) AS result_rows, count(DISTINCT city) AS cities FROM demand_ranking
UNION ALL SELECT 'days_by_temperature', count(*), count(DISTINCT city) FROM days_by_temperature
UNION ALL SELECT 'city_profile', count(*), count(DISTINCT city) FROM city_profile
UNION ALL SELECT 'extreme_weather_days', count(*), count(DISTINCT city) FROM extreme_weather_days
UNION ALL SELECT 'city_profile_rounded', count(*), count(DISTINCT city) FROM city_profile_rounded
UNION ALL SELECT 'seasonal_demand', count(*), count(DISTINCT city) FROM seasonal_demand
UNION ALL SELECT 'top_extreme_days', count(*), count(DISTINCT city) FROM top_extreme_days
UNION ALL SELECT 'annual_demand', count(*), count(DISTINCT city) FROM annual_demand
