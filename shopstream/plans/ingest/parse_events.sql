-- Posted action logs as a typed table.
-- uses: posted_logs
SELECT * EXCLUDE (vs) FROM posted_logs WHERE log_type IS DISTINCT FROM 'startup'
