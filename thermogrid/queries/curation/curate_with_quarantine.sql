-- uses: weather_rows, energy_rows
WITH records AS (
    SELECT 'weather' AS dataset, record_id, city, date, day, temp_mean_f BETWEEN -60 AND 140 AS in_range FROM weather_rows
    UNION SELECT 'energy', record_id, city, date, day, avg_demand_mwh > 0 AND avg_demand_mwh <= 500000 FROM energy_rows
), tested AS (
    SELECT *, CASE WHEN city IS NULL OR day IS NULL THEN 'bad_key'
                   WHEN record_id < max(record_id) OVER (PARTITION BY dataset, city, day) THEN 'superseded'
                   WHEN in_range IS NULL THEN 'missing_measure'
                   WHEN NOT in_range THEN 'out_of_range' END AS fault
    FROM records
)
SELECT dataset, record_id, city, date AS date_text, coalesce(fault, 'unmatched') AS reason
FROM tested
QUALIFY fault IS NOT NULL OR count(*) FILTER (fault IS NULL) OVER (PARTITION BY city, day) < 2
