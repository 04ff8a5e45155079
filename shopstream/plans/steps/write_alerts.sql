-- A rebuild gives the alert table that the streaming job keeps.
-- uses: alert_job
SELECT * FROM alert_job
