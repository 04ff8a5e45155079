-- A rebuild gives the active device table that the streaming job keeps.
-- uses: dau_job
SELECT * FROM dau_job
