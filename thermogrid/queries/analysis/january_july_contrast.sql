-- uses: city_days_in_millionths
WITH months AS (
    SELECT city, month(date) AS month_no, avg(avg_demand_mwh) AS mwh, avg(demand_millionths) AS millionths,
           avg(temp_mean_f) AS temp_f
    FROM city_days_in_millionths
    GROUP BY ALL
)
SELECT city, jan.mwh AS january_mwh, jul.mwh AS july_mwh, jan.temp_f AS january_temp_f, jul.temp_f AS july_temp_f,
       jul.mwh / jan.mwh AS july_to_january, CASE WHEN jul.millionths > jan.millionths THEN 'July' ELSE 'January' END AS peak_month
FROM months jan JOIN months jul USING (city)
WHERE jan.month_no = 1 AND jul.month_no = 7
