-- uses: dq_duplicate_keys, dq_incomplete_hours, dq_temperature_range, dq_demand_range, dq_thin_dates
WITH rules (rule_no, rule, severity, violations) AS (
    SELECT 1, 'duplicate_keys', 'hard', count(*) FROM dq_duplicate_keys
    UNION ALL SELECT 2, 'incomplete_hours', 'soft', count(*) FROM dq_incomplete_hours
    UNION ALL SELECT 3, 'temperature_range', 'hard', count(*) FROM dq_temperature_range
    UNION ALL SELECT 4, 'demand_range', 'hard', count(*) FROM dq_demand_range
    UNION ALL SELECT 5, 'thin_dates', 'soft', count(*) FROM dq_thin_dates
), failed AS (SELECT min(rule_no) FROM rules WHERE severity = 'hard' AND violations > 0)
SELECT *, violations = 0 AS passed, rule_no IS NOT DISTINCT FROM (FROM failed) AS aborts,
       (FROM failed) IS NULL AS write_allowed
FROM rules
