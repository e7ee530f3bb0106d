-- uses: demand_entries
SELECT fetch_id, period, entry_no, value, demand_mwh
FROM demand_entries
WHERE series_type = 'D' AND regexp_full_match(period, request_date || 'T([01]\d|2[0-3])')
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY period, entry_no) <= 24
