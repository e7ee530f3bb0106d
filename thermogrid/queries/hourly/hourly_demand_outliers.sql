-- uses: hourly_readings
SELECT region_id, period, demand AS demand_mwh, median_mwh,
       median(abs(demand - median_mwh)) OVER (PARTITION BY region_id, hour) AS mad_mwh,
       CASE WHEN demand <= 0 OR demand > 500000 THEN 'out_of_range'
            WHEN mad_mwh > 0 AND abs(demand - median_mwh) > 8 * mad_mwh THEN 'far_from_median' END AS reason
FROM (SELECT *, median(demand) OVER (PARTITION BY region_id, hour) AS median_mwh FROM hourly_readings)
QUALIFY reason IS NOT NULL
