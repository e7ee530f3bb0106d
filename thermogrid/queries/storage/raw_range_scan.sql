-- uses: archive_records
SELECT * FROM archive_records WHERE folder_date BETWEEN DATE '2026-01-03' AND DATE '2026-02-10'
