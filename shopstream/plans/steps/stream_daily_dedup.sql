-- The active device table.
-- uses: dau_job
SELECT * FROM dau_job
