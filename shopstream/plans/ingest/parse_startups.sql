-- Posted launch logs as a typed table.
-- uses: posted_logs
SELECT * EXCLUDE (evid, pgid, npgid, itemid) FROM posted_logs WHERE log_type = 'startup'
