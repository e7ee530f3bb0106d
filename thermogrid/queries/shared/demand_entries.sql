-- uses: usable_demand
SELECT fetch_id, (position - 1)::INTEGER AS entry_no, region_id, request_date,
       entry ->> 'period' AS period, entry ->> 'type' AS series_type, entry ->> 'value' AS value,
       CASE WHEN isfinite(try_cast(trim(value) AS DOUBLE)) THEN trim(value)::DOUBLE END AS demand_mwh
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position
    FROM (SELECT fetch_id, region_id, request_date, json_extract(body, '$.response.data[*]') AS entries FROM usable_demand)
)
