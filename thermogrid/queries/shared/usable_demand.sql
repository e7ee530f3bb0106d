SELECT DISTINCT *
FROM demand_payloads
WHERE http_status = 200 AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
