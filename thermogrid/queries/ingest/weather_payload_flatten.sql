-- uses: usable_weather
WITH arrays AS (
    SELECT fetch_id, city, json_extract_string(body, '$.daily.time[*]') AS times, [
        json_extract_string(body, '$.daily.temperature_2m_max[*]'),
        json_extract_string(body, '$.daily.temperature_2m_min[*]'),
        json_extract_string(body, '$.daily.temperature_2m_mean[*]'),
        json_extract_string(body, '$.daily.precipitation_sum[*]'),
        json_extract_string(body, '$.daily.windspeed_10m_max[*]')
    ] AS measures
    FROM usable_weather
), entries AS (
    SELECT fetch_id, city, i, times[i] AS day, list_transform(
        measures, lambda m: CASE WHEN isfinite(try_cast(trim(m[i]) AS DOUBLE)) THEN try_cast(trim(m[i]) AS DOUBLE) END
    ) AS n
    FROM (SELECT *, generate_subscripts(times, 1) AS i FROM arrays)
)
SELECT fetch_id, (i - 1)::INTEGER AS entry_no, city,
       CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}') THEN try_cast(day AS DATE) END AS date,
       n[1] AS temp_max_f, n[2] AS temp_min_f, n[3] AS temp_mean_f, n[4] AS precipitation_mm, n[5] AS windspeed_max_kmh
FROM entries
