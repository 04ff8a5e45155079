-- One day of the active device table.
-- uses: dau_job
SELECT * FROM dau_job WHERE log_date = '2024-01-15'
