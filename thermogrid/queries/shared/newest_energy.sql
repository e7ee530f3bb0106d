-- uses: energy_rows
SELECT *
FROM energy_rows
WHERE city IS NOT NULL AND day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, day ORDER BY record_id DESC) = 1
