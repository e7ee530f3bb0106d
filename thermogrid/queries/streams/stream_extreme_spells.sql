-- uses: newest_weather
WITH days AS (
    SELECT city, day, CASE WHEN temp_mean_f >= 80 THEN 'hot' WHEN temp_mean_f <= 32 THEN 'cold' ELSE 'moderate' END AS kind
    FROM newest_weather
    WHERE temp_mean_f BETWEEN -60 AND 140
), streaks AS (
    SELECT city, kind, max(day) AS end_date, count(*)::INTEGER AS length
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY city, kind ORDER BY day))::INTEGER AS streak FROM days)
    GROUP BY city, kind, streak
)
SELECT city, max(end_date) AS last_date, arg_max(kind, end_date) AS current_kind, arg_max(length, end_date) AS current_days,
       coalesce(max(length) FILTER (kind = 'hot'), 0) AS longest_hot_days,
       coalesce(max(length) FILTER (kind = 'cold'), 0) AS longest_cold_days
FROM streaks
GROUP BY city
