-- uses: archive_files
-- Every object in a valid array. `among_objects` says that the array holds nothing else.
SELECT dataset, folder_date, record ->> 'city' AS city, record ->> 'date' AS date_text,
       n[1] AS temp_max_f, n[2] AS temp_min_f, n[3] AS temp_mean_f, n[4] AS precipitation_mm, n[5] AS windspeed_max_kmh,
       record ->> 'region_id' AS region_id, n[6] AS avg_demand_mwh, n[7] AS max_demand_mwh, n[8] AS min_demand_mwh,
       try_cast(trunc(n[9]) AS INTEGER) AS hours_collected, among_objects
FROM (
    SELECT *, list_transform(
        json_extract_string(record, [
            'temp_max_f', 'temp_min_f', 'temp_mean_f', 'precipitation_mm', 'windspeed_max_kmh',
            'avg_demand_mwh', 'max_demand_mwh', 'min_demand_mwh', 'hours_collected'
        ]),
        lambda x: CASE WHEN isfinite(try_cast(trim(x) AS DOUBLE)) THEN try_cast(trim(x) AS DOUBLE) END
    ) AS n
    FROM (SELECT dataset, folder_date, unnest(entries) AS record, records IS NOT NULL AS among_objects FROM archive_files)
    WHERE json_type(record) = 'OBJECT'
)
