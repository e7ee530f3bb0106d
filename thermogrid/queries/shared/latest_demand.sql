-- uses: usable_demand
SELECT region_id, request_date AS date, max(fetch_id) AS fetch_id FROM usable_demand GROUP BY ALL
