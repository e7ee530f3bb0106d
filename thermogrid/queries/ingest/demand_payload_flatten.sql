-- uses: demand_entries
SELECT * EXCLUDE (value) FROM demand_entries
