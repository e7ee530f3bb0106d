-- uses: joined_rows
SELECT city, date, temp_mean_f FROM joined_rows WHERE temp_mean_f NOT BETWEEN -60 AND 140 OR isnan(temp_mean_f)
