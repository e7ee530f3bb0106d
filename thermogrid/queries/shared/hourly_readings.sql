SELECT region_id, period, left(period, 10)::DATE AS date, right(period, 2)::INTEGER AS hour,
       date + to_hours(hour) AS instant,
       CASE WHEN isfinite(try_cast(trim(value) AS DOUBLE)) THEN trim(value)::DOUBLE END AS demand
FROM demand_readings
WHERE series_type = 'D' AND region_id IS NOT NULL
  AND regexp_full_match(period, '\d{4}-\d{2}-\d{2}T([01]\d|2[0-3])') AND try_cast(left(period, 10) AS DATE) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_id, period ORDER BY reading_id DESC) = 1
