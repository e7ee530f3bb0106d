-- uses: usable_weather, usable_demand
WITH calls AS (
    SELECT 'weather' AS dataset, start_date AS date, end_date, city AS place, fetch_id, fetched_at, http_status,
           fetch_id IN (SELECT fetch_id FROM usable_weather) AS usable
    FROM weather_payloads
    UNION
    SELECT 'energy', request_date, request_date, region_id, fetch_id, fetched_at, http_status,
           fetch_id IN (SELECT fetch_id FROM usable_demand)
    FROM demand_payloads
), numbered AS (
    SELECT *, row_number() OVER (request ORDER BY fetched_at, fetch_id) = 1 AS is_first,
           (epoch_us(min(fetched_at) FILTER (usable) OVER request) - epoch_us(fetched_at)) / 1e6 AS wait_seconds
    FROM calls
    WINDOW request AS (PARTITION BY dataset, date, end_date, place)
)
SELECT dataset, date, count(*) FILTER (is_first) AS requests,
       count(wait_seconds) FILTER (is_first AND NOT usable) AS recovered_requests,
       count(*) FILTER (is_first AND wait_seconds IS NULL) AS lost_requests, count(*) AS calls,
       count(*) FILTER (http_status IS NULL) AS unreachable_calls, count(*) FILTER (http_status = 429) AS throttled_calls,
       count(*) FILTER (http_status NOT IN (200, 429)) AS refused_calls,
       count(*) FILTER (http_status = 200 AND NOT usable) AS damaged_calls,
       avg(wait_seconds) FILTER (is_first AND NOT usable) AS avg_recovery_seconds
FROM numbered
GROUP BY dataset, date
