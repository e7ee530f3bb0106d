-- uses: joined_rows
SELECT date, count(*) AS row_count FROM joined_rows GROUP BY date HAVING count(*) < 40
