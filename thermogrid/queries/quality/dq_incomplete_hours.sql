-- uses: joined_rows
SELECT city, date, region_id, hours_collected FROM joined_rows WHERE hours_collected < 24
