-- uses: joined_rows
SELECT city, date, count(*) AS row_count FROM joined_rows GROUP BY city, date HAVING count(*) > 1
