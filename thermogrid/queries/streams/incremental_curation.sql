-- uses: curate_daily_job
SELECT city, date, region_id, temp_mean_f, avg_demand_mwh, temp_range_f, is_hot_day, is_cold_day FROM curate_daily_job
