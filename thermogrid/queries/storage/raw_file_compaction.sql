-- uses: archive_records
WITH files AS (
    SELECT dataset, date_trunc('month', folder_date)::DATE AS month_start, count(*) AS source_files,
           count(*) FILTER (records IS NULL) AS unreadable_files
    FROM archive_files
    GROUP BY ALL
), contents AS (
    SELECT dataset, date_trunc('month', folder_date)::DATE AS month_start, folder_date, city,
           CASE dataset WHEN 'weather' THEN temp_mean_f ELSE avg_demand_mwh END AS measure
    FROM archive_records
)
SELECT dataset, month_start, source_files, unreadable_files, count(folder_date) AS records,
       count(DISTINCT city) AS cities, count(measure) AS measured_records, sum(measure) AS measure_total
FROM files LEFT JOIN contents USING (dataset, month_start)
GROUP BY ALL
