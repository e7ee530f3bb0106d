-- uses: archive_files
SELECT dataset, folder_date, count(*) AS files, sum(size_bytes)::BIGINT AS size_bytes,
       count(*) FILTER (f.records IS NULL) AS unreadable_files, count(*) FILTER (len(f.records) = 0) AS empty_files,
       coalesce(sum(len(f.records)), 0)::BIGINT AS records, max(modified_at) AS last_modified,
       (sum(count(*)) OVER (PARTITION BY dataset))::BIGINT AS dataset_files
FROM archive_files f
GROUP BY dataset, folder_date
