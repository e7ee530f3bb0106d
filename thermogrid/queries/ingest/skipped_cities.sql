-- uses: demand_requests
WITH asked AS (
    SELECT city, region_id, unnest((SELECT list(DISTINCT request_date) FROM demand_payloads)) AS date FROM region_map
), answered AS (
    SELECT DISTINCT region_id, request_date AS date, true AS has_answer FROM demand_payloads WHERE http_status = 200
)
SELECT city, date, region_id,
       CASE WHEN has_answer IS NULL THEN 'no_answer'
            WHEN has_bad_value IS NULL THEN 'invalid_body'
            WHEN has_bad_value THEN 'bad_value' END AS reason
FROM asked LEFT JOIN answered USING (region_id, date) LEFT JOIN demand_requests USING (region_id, date)
WHERE reason IS NOT NULL
