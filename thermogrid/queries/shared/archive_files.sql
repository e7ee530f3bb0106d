-- `entries` is null unless the file is a JSON array, `records` unless it is one of objects.
SELECT path, modified_at, strlen(content) AS size_bytes, part.dataset,
       try_cast(concat_ws('-', part.y, part.m, part.d) AS DATE) AS folder_date,
       CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS entries,
       CASE WHEN len(list_filter(entries, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0 THEN entries END AS records
FROM (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS document,
           regexp_extract(path, '^raw/(weather|energy)/year=(\d{4})/month=(\d\d)/day=(\d\d)/[^/]+$', ['dataset', 'y', 'm', 'd']) AS part
    FROM raw_files
)
WHERE folder_date IS NOT NULL
