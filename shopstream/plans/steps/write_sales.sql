-- A rebuild gives the sale table that the streaming job keeps.
-- uses: sale_job
SELECT * FROM sale_job
