SELECT city, lat, lon, region_id, lat IS NOT NULL AND region_id IS NOT NULL AS in_both
FROM city_list FULL JOIN region_map USING (city)
