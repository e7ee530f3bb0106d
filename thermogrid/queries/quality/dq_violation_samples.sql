-- uses: dq_duplicate_keys, dq_temperature_range, dq_demand_range, dq_thin_dates
WITH offenders (rule, city, date, observed) AS (
    SELECT 'duplicate_keys', city, date, row_count::DOUBLE FROM dq_duplicate_keys
    UNION ALL SELECT 'temperature_range', city, date, temp_mean_f FROM dq_temperature_range
    UNION ALL SELECT 'demand_range', city, date, avg_demand_mwh FROM dq_demand_range
    UNION ALL SELECT 'thin_dates', NULL, date, row_count FROM dq_thin_dates
)
SELECT rule, (row_number() OVER shown)::INTEGER AS sample_no, count(*) OVER (PARTITION BY rule) AS violations,
       city, date, observed
FROM offenders
WINDOW shown AS (PARTITION BY rule ORDER BY CASE WHEN rule = 'thin_dates' THEN observed END, date, city, observed)
QUALIFY sample_no <= 10
