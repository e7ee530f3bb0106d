-- uses: landing_calendar
SELECT dataset, count(*) AS total_dates,
       count(*) FILTER (state = 'landed') AS landed_dates, count(*) FILTER (state <> 'landed') AS pending_dates,
       min(date) FILTER (state <> 'landed') AS first_pending, max(date) FILTER (state <> 'landed') AS last_pending
FROM landing_calendar
GROUP BY dataset
