-- uses: archive_files
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-03-21', INTERVAL 1 DAY))::DATE AS date
), landed AS (
    SELECT 'weather' AS dataset, folder_date FROM raw_weather
    UNION SELECT 'energy', folder_date FROM raw_energy
    UNION SELECT dataset, folder_date FROM archive_files WHERE len(entries) > 0
)
SELECT dataset, date,
       CASE WHEN EXISTS (FROM landed l WHERE l.dataset = d.dataset AND l.folder_date = d.date) THEN 'landed'
            WHEN EXISTS (FROM archive_files f WHERE f.dataset = d.dataset AND f.folder_date = d.date) THEN 'unusable'
            ELSE 'missing' END AS state
FROM (SELECT unnest(['weather', 'energy']) AS dataset, date FROM days) d
